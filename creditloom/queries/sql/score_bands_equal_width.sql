WITH
-- include scores
, ranges AS (SELECT score_name, split, min(score) AS low, max(score) AS high FROM scores GROUP BY ALL)
SELECT score_name, split, band, min(score) AS min_score, max(score) AS max_score, count(*) AS volume,
       avg(target) AS event_rate
FROM (SELECT *, len([i FOR i IN range(1, 10) IF low + i * ((high - low) / 10) < score])::INT AS band
      FROM scores JOIN ranges USING (score_name, split))
GROUP BY ALL
