WITH
-- include scores
, judged AS (SELECT *, split AS segment FROM scores)
-- include score_metrics
SELECT score_name, segment AS split, tp, fp, fn, tn, accuracy, "precision", recall, auc, gini, ks FROM score_metrics
