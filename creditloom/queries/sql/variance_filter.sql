WITH
-- include filled_cells
SELECT feature, mean, var_samp(value) AS variance, coalesce(var_samp(value) >= 0.1, false) AS kept
FROM mean_filled WHERE dataset = 'train' GROUP BY feature, mean
