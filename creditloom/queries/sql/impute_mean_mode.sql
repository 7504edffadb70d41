WITH
-- include filled_cells
, known AS (
    SELECT * REPLACE (
        if(feature IN ('region_rating_client', 'own_car_age', 'cnt_enquiries_year'), nullif(value, -1), value) AS value
    ) FROM all_numbers
), new_numbers AS (
    SELECT * REPLACE (coalesce(value, avg(value) FILTER (dataset = 'train') OVER (PARTITION BY feature)) AS value)
    FROM known
), new_texts AS (SELECT * REPLACE (coalesce(value, 'VERIFICAR') AS value) FROM filled_texts)
-- include number_columns
-- include text_columns
SELECT * FROM text_columns JOIN number_columns USING (dataset, sk_id_curr)
