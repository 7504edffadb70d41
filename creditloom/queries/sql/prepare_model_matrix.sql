WITH
-- include filled_cells
, routes AS (
    SELECT feature, if(count(DISTINCT value) < 20, 'cat_low', 'cat_high') AS route,
           (SELECT avg(target) FROM application_train) AS prior
    FROM texts GROUP BY feature
), learned AS (
    SELECT feature, value, count(*) AS n, avg(target) AS rate FROM filled_texts WHERE dataset = 'train' GROUP BY ALL
), weighted AS (
    SELECT *, value AS text, nullif(prior * (1 - prior), 0) AS v, n * v / (n * v + rate * (1 - rate)) AS w
    FROM filled_texts JOIN routes USING (feature) LEFT JOIN learned USING (feature, value) WHERE dataset = 'test'
)
SELECT sk_id_curr, feature, 'num' AS route, feature AS matrix_column, value
FROM robustly_scaled WHERE dataset = 'test' AND value IS NOT NULL AND NOT feature ^@ 'var_'
UNION ALL SELECT sk_id_curr, feature, route, if(n > 0, feature || '_' || text, NULL), if(n > 0, 1, 0)
FROM weighted WHERE route = 'cat_low'
UNION ALL SELECT sk_id_curr, feature, route, feature, coalesce(w * rate + (1 - w) * prior, prior)
FROM weighted WHERE route = 'cat_high'
