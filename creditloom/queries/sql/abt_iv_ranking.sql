WITH
-- include base_table_cells
-- include strengths
SELECT feature, origin, volume, iv, strength FROM strengths JOIN features USING (feature)
