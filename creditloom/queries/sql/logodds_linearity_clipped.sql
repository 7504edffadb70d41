WITH
-- include curve_points
, used_points AS (FROM clipped_points)
-- include lines
SELECT * FROM lines
