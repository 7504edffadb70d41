credit_slices AS (
    SELECT * EXCLUDE (days_credit), days_credit >= -90 AS u3m, days_credit >= -180 AS u6m,
           days_credit >= -270 AS u9m, days_credit >= -360 AS u12m,
           upper(credit_active) = 'CLOSED' AS cred_act_cld, upper(credit_active) = 'ACTIVE' AS cred_act_act,
           upper(credit_currency) = 'CURRENCY 1' AS cred_curr_1
    FROM bureau
), slice_totals AS (
    SELECT sk_id_curr, slice,
        max(if(inside, COLUMNS('.*day.*'), NULL)) AS "qt_max_\0",
        min(if(inside, COLUMNS('.*day.*'), NULL)) AS "qt_min_\0",
        sum(if(inside, cnt_credit_prolong, NULL))::BIGINT AS vl_tot_cnt_credit_prolong,
        round(sum(if(inside, COLUMNS('^amt_.*')::VARCHAR::DECIMAL(30, 10), NULL)), 2)::DOUBLE AS "vl_tot_\0",
        round(avg(if(inside, COLUMNS('^(amt|cnt)_.*')::VARCHAR::DECIMAL(30, 10), NULL))::DECIMAL(18, 7), 2)::DOUBLE
            AS "vl_med_\0"
    FROM credit_slices
    UNPIVOT INCLUDE NULLS (inside FOR slice IN (u3m, u6m, u9m, u12m, cred_act_cld, cred_act_act, cred_curr_1))
    GROUP BY sk_id_curr, slice
), bureau_cells AS (
    SELECT sk_id_curr, upper(measure || '_' || slice || '_bureau') AS feature, value::DOUBLE AS value
    FROM slice_totals UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('^(qt|vl)_')))
)
