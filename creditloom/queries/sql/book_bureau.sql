WITH
-- include bureau_cells
SELECT sk_id_curr,
    any_value(if(slice = 'u3m', COLUMNS('^(qt|vl)_.*'), NULL)) AS "\0_u3m_bureau",
    any_value(if(slice = 'u6m', COLUMNS('^(qt|vl)_.*'), NULL)) AS "\0_u6m_bureau",
    any_value(if(slice = 'u9m', COLUMNS('^(qt|vl)_.*'), NULL)) AS "\0_u9m_bureau",
    any_value(if(slice = 'u12m', COLUMNS('^(qt|vl)_.*'), NULL)) AS "\0_u12m_bureau",
    any_value(if(slice = 'cred_act_cld', COLUMNS('^(qt|vl)_.*'), NULL)) AS "\0_cred_act_cld_bureau",
    any_value(if(slice = 'cred_act_act', COLUMNS('^(qt|vl)_.*'), NULL)) AS "\0_cred_act_act_bureau",
    any_value(if(slice = 'cred_curr_1', COLUMNS('^(qt|vl)_.*'), NULL)) AS "\0_cred_curr_1_bureau"
FROM slice_totals GROUP BY sk_id_curr
