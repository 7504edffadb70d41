WITH
-- include scores
SELECT score_name, bin, count(*) AS volume, avg(score) AS mean_score, avg(target) AS event_rate
FROM (SELECT *, len([i FOR i IN range(1, 10) IF i / 10 < score])::INT AS bin FROM scores WHERE score BETWEEN 0 AND 1)
GROUP BY ALL
