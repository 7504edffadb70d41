WITH
-- include scores
SELECT DISTINCT score_name, score AS threshold,
       sum(target) OVER downwards::BIGINT AS cum_events, sum(1 - target) OVER downwards::BIGINT AS cum_non_events,
       cum_events / nullif(sum(target) OVER own, 0) AS tpr, cum_non_events / nullif(sum(1 - target) OVER own, 0) AS fpr,
       cum_events / (cum_events + cum_non_events) AS "precision"
FROM scores WINDOW own AS (PARTITION BY score_name), downwards AS (PARTITION BY score_name ORDER BY score DESC)
