WITH
-- include curve_points
SELECT feature, bin, category, volume, x, log_odds FROM clipped_points
