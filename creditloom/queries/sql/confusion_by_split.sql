WITH
-- include scores
SELECT score_name, split, target AS actual, (score > 0.5)::INT AS predicted, count(*) AS volume FROM scores GROUP BY ALL
