WITH
-- include scores
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY score_name ORDER BY score, sk_id_curr) - 1 AS r,
           count(*) OVER (PARTITION BY score_name) AS n
    FROM scores
)
SELECT score_name, greatest(1, ceil(10 * r / greatest(n - 1, 1)))::INT AS decile, min(score) AS min_score,
       max(score) AS max_score, count(*) AS volume, sum(target)::BIGINT AS events, avg(target) AS event_rate
FROM ranked GROUP BY ALL
