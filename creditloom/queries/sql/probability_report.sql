WITH
-- include scores
, judged AS (SELECT *, 0 AS segment FROM scores WHERE score BETWEEN 0 AND 1)
-- include score_metrics
SELECT score_name, volume, auc, brier, average_precision, log_loss FROM score_metrics
