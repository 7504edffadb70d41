-- include book_cells
,
-- include application_cells
, numbers AS (
    SELECT upper(feature) AS feature, value, target FROM all_numbers WHERE dataset = 'train' AND value IS NOT NULL
    UNION ALL SELECT feature, value, target FROM book_cells JOIN application_train USING (sk_id_curr)
), texts AS (
    SELECT upper(feature) AS feature, value, target FROM all_texts WHERE dataset = 'train' AND value IS NOT NULL
), features AS (
    SELECT *, false AS is_text FROM book_features
    UNION SELECT 'application', upper(feature), false FROM all_numbers
    UNION SELECT 'application', upper(feature), true FROM all_texts
)
