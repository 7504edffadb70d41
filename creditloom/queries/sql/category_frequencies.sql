WITH
-- include training_cells
, cells AS (
    SELECT 'application_train' AS table_name, feature, value FROM texts
    UNION ALL SELECT 'previous_application', feature, value
    FROM previous_application UNPIVOT (value FOR feature IN (COLUMNS('^(name|code|weekday|channel|product)_')))
)
SELECT table_name, feature, value AS category, count(*) AS volume,
       row_number() OVER (PARTITION BY table_name, feature ORDER BY count(*) DESC, value)::INT AS place
FROM cells GROUP BY table_name, feature, value
QUALIFY count(*) OVER (PARTITION BY table_name, feature) <= 30
