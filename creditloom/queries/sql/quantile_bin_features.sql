WITH
-- include training_cells
-- include decile_bins
, new_numbers AS (SELECT dataset, sk_id_curr, feature, bin AS value FROM decile_bins)
-- include number_columns
SELECT * FROM (
    SELECT sk_id_curr, target, COLUMNS('^(name|code|flag_own|occupation|organization|walls|employer)')
    FROM application_train
) LEFT JOIN (
    SELECT sk_id_curr, COLUMNS(* EXCLUDE (dataset, sk_id_curr)) AS "bin_\0" FROM number_columns
) USING (sk_id_curr)
