WITH
-- include filled_cells
, new_numbers AS (FROM mean_filled)
, new_texts AS (SELECT * REPLACE (coalesce(value, 'VERIFICAR') AS value) FROM all_texts)
-- include number_columns
-- include text_columns
SELECT * EXCLUDE dataset FROM text_columns JOIN number_columns USING (dataset, sk_id_curr) WHERE dataset = 'test'
