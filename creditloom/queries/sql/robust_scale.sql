WITH
-- include filled_cells
, new_numbers AS (FROM robustly_scaled)
-- include number_columns
SELECT * FROM number_columns
