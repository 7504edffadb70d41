-- include scores
, numbers AS (SELECT *, score_name || split AS feature, 1 - score AS value FROM scores)
-- include decile_bins
, score_deciles AS (
    SELECT score_name, split, bin AS decile, min(value) * 1000 AS min_score, max(value) * 1000 AS max_score,
           count(*) AS volume, sum(target)::BIGINT AS events, avg(target) AS event_rate,
           sum(target) / nullif(sum(sum(target)) OVER (PARTITION BY score_name, split), 0) AS event_share
    FROM decile_bins GROUP BY score_name, split, bin
)
