WITH
-- include training_cells
, learned AS (
    SELECT feature, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM numbers GROUP BY feature
), new_numbers AS (
    SELECT * REPLACE ((value - mean) / deviation AS value) FROM all_numbers LEFT JOIN learned USING (feature)
)
-- include number_columns
SELECT * FROM number_columns
