WITH
-- include curve_points
, used_points AS (SELECT *, ln(nullif(rate, 0) / nullif(1 - rate, 0)) AS log_odds FROM number_points)
-- include lines
SELECT * FROM lines
