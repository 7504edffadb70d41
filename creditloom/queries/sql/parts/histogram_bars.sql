, ranges AS (
    SELECT segment, feature, bins, min(value) AS low, max(value) AS high, count(*) AS n FROM observed GROUP BY ALL
), bounds AS (
    SELECT *, low + bin * ((high - low) / bins) AS lower_edge, bin = bins - 1 OR low = high AS is_last,
           if(is_last, high, low + (bin + 1) * ((high - low) / bins)) AS upper_edge
    FROM (SELECT *, unnest(range(if(low = high, 1, bins)))::INT AS bin FROM ranges)
), histogram_bars AS (
    SELECT *, (SELECT count(*) FROM observed o
               WHERE o.segment = b.segment AND o.feature = b.feature
                 AND value >= lower_edge AND (is_last OR value < upper_edge)) AS volume
    FROM bounds b
)
