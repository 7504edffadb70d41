, ranked AS (
    SELECT *, sum(target) OVER own AS e, sum(1 - target) OVER own AS g,
           sum(target) OVER downwards AS cum_e, sum(1 - target) OVER downwards AS cum_g,
           (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank
    FROM judged
    WINDOW own AS (PARTITION BY score_name, segment),
           upwards AS (PARTITION BY score_name, segment ORDER BY score),
           downwards AS (PARTITION BY score_name, segment ORDER BY score DESC)
), measured AS (
    SELECT score_name, segment, count(*) AS volume, sum(target)::BIGINT AS events,
           count(*) FILTER (score > 0.5 AND target = 1) AS tp, count(*) FILTER (score > 0.5 AND target = 0) AS fp,
           count(*) FILTER (score <= 0.5 AND target = 1) AS fn, count(*) FILTER (score <= 0.5 AND target = 0) AS tn,
           (sum(mean_rank * target) - max(e * (e + 1) / 2)) / nullif(max(e * g), 0) AS auc,
           max(abs(cum_e * g - cum_g * e)) / nullif(max(e * g), 0) AS ks,
           max(cum_e * g - cum_g * e) / nullif(max(e * g), 0) AS ks_signed,
           coalesce(avg(cum_e / (cum_e + cum_g)) FILTER (target = 1), 0) AS average_precision,
           avg((score - target) ^ 2) AS brier,
           avg(-ln(least(greatest(if(target = 1, score, 1 - score), pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
    FROM ranked GROUP BY score_name, segment
), score_metrics AS (
    SELECT *, (tp + tn) / volume AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS "precision",
           if(tp = 0, 0, tp / (tp + fn)) AS recall, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
           2 * auc - 1 AS gini
    FROM measured
)
