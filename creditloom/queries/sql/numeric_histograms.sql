WITH
-- include training_cells
, observed AS (
    SELECT 'application_train' AS segment, feature, value, 30 AS bins FROM numbers
    UNION ALL SELECT 'installments_payments', feature, value, 30
    FROM installments_payments UNPIVOT (value FOR feature IN (COLUMNS('^(num|days|amt)_')))
)
-- include histogram_bars
SELECT segment AS table_name, feature, bin, lower_edge, upper_edge, volume FROM histogram_bars
