WITH
-- include scores
, observed AS (SELECT target AS segment, score_name AS feature, score AS value, 50 AS bins FROM scores)
-- include histogram_bars
SELECT feature AS score_name, segment AS target, bin, lower_edge, upper_edge, volume,
       volume / nullif(n * (high - low) / bins, 0) AS density
FROM histogram_bars
