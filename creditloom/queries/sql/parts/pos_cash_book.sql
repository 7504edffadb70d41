loan_months AS (
    SELECT *, unnest(['all', regexp_replace(upper(name_contract_status), '[\t-\r\x{85}\pZ]', '_', 'g')]) AS status_label
    FROM pos_cash_balance
), loan_totals AS (
    SELECT sk_id_prev, status_label,
        avg(if(months_balance >= -3, COLUMNS('^cnt_.*'), NULL)) AS "vl_med_\0_u3m_pos_cash",
        avg(if(months_balance >= -6, COLUMNS('^cnt_.*'), NULL)) AS "vl_med_\0_u6m_pos_cash",
        avg(if(months_balance >= -12, COLUMNS('^cnt_.*'), NULL)) AS "vl_med_\0_u12m_pos_cash",
        sum(if(months_balance >= -3, COLUMNS('^sk_dpd.*'), NULL)) AS "qt_tot_\0_u3m_pos_cash",
        sum(if(months_balance >= -6, COLUMNS('^sk_dpd.*'), NULL)) AS "qt_tot_\0_u6m_pos_cash",
        sum(if(months_balance >= -12, COLUMNS('^sk_dpd.*'), NULL)) AS "qt_tot_\0_u12m_pos_cash",
        avg(if(months_balance >= -3, COLUMNS('^sk_dpd.*'), NULL)) AS "qt_med_\0_u3m_pos_cash",
        avg(if(months_balance >= -6, COLUMNS('^sk_dpd.*'), NULL)) AS "qt_med_\0_u6m_pos_cash",
        avg(if(months_balance >= -12, COLUMNS('^sk_dpd.*'), NULL)) AS "qt_med_\0_u12m_pos_cash"
    FROM loan_months WHERE status_label IS NOT NULL GROUP BY sk_id_prev, status_label
), pos_cash_book AS (
    SELECT sk_id_prev, status_label, COLUMNS('_tot_')::BIGINT, round(COLUMNS('_med_')::DECIMAL(18, 7), 2)::DOUBLE
    FROM loan_totals
)
