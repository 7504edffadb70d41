WITH
-- include filled_cells
, new_numbers AS (FROM median_filled)
-- include number_columns
SELECT * EXCLUDE dataset FROM number_columns WHERE dataset = 'test'
