WITH
-- include bureau_cells
SELECT sk_id_bureau, sk_id_curr, if(COLUMNS('^(u\d+m|cred_)'), 1, 0) FROM credit_slices
