WITH
-- include training_cells
, cells AS (SELECT feature, unnest(['all', target::VARCHAR]) AS segment, value FROM numbers)
, quartiles AS (
    SELECT feature, segment, count(*) AS volume,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM cells GROUP BY ALL
), fenced AS (
    SELECT *, value < q1 - 1.5 * (q3 - q1) AS too_low, value > q3 + 1.5 * (q3 - q1) AS too_high
    FROM cells JOIN quartiles USING (feature, segment)
)
SELECT feature, segment, volume, q1, median, q3,
       least(min(value) FILTER (NOT too_low), q1) AS whisker_low,
       greatest(max(value) FILTER (NOT too_high), q3) AS whisker_high,
       count(*) FILTER (too_low OR too_high) AS outliers
FROM fenced GROUP BY feature, segment, volume, q1, median, q3
