WITH
-- include scores
, judged AS (SELECT *, 0 AS segment FROM scores QUALIFY count(*) OVER (PARTITION BY sk_id_curr) = 3)
-- include score_metrics
, entrants AS (
    SELECT score_name, coalesce(COLUMNS('^(volume|accuracy|precision|recall|f1)$'), 0), auc, gini, ks
    FROM unnest(['ext_score_1', 'ext_score_2', 'ext_score_3']) AS listed (score_name)
    LEFT JOIN score_metrics USING (score_name)
)
SELECT score_name, volume, accuracy, "precision", recall, f1, auc, gini, ks,
       row_number() OVER (ORDER BY auc DESC, score_name)::INT AS place,
       concat_ws(',', if(accuracy = max(accuracy) OVER (), 'accuracy', NULL),
                      if("precision" = max("precision") OVER (), 'precision', NULL),
                      if(recall = max(recall) OVER (), 'recall', NULL),
                      if(f1 = max(f1) OVER (), 'f1', NULL),
                      if(auc = max(auc) OVER (), 'auc', NULL),
                      if(gini = max(gini) OVER (), 'gini', NULL),
                      if(ks = max(ks) OVER (), 'ks', NULL)) AS best_in
FROM entrants
