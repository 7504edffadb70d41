-- include training_cells
, centers AS (SELECT feature, avg(value) AS mean, median(value) AS middle FROM numbers GROUP BY feature)
, modes AS (
    SELECT feature, first(value ORDER BY n DESC, value) AS mode
    FROM (SELECT feature, value, count(*) AS n FROM texts GROUP BY ALL) GROUP BY feature
), filled_texts AS (
    SELECT all_texts.* REPLACE (coalesce(value, mode) AS value) FROM all_texts LEFT JOIN modes USING (feature)
), mean_filled AS (
    SELECT * REPLACE (coalesce(value, mean) AS value) FROM all_numbers LEFT JOIN centers USING (feature)
), median_filled AS (
    SELECT * REPLACE (coalesce(value, middle) AS value) FROM all_numbers LEFT JOIN centers USING (feature)
), spreads AS (
    SELECT feature, coalesce(nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0), 1) AS spread
    FROM median_filled WHERE dataset = 'train' GROUP BY feature
), robustly_scaled AS (
    SELECT * REPLACE ((value - middle) / spread AS value) FROM median_filled JOIN spreads USING (feature)
)
