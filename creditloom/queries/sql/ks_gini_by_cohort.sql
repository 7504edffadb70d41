WITH
-- include scores
, judged AS (SELECT *, cohort AS segment FROM scores)
-- include score_metrics
SELECT score_name, segment AS cohort, volume, events, 100 * ks_signed AS ks, 100 * gini AS gini FROM score_metrics
