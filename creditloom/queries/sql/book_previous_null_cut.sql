WITH
-- include previous_cells
SELECT * FROM previous_profile
