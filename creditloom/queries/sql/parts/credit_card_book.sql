card_months AS (
    SELECT sk_id_prev, months_balance, COLUMNS('^(amt_|cnt_|sk_dpd)')::VARCHAR::DECIMAL(30, 10),
           unnest(['all', regexp_replace(upper(name_contract_status), '[\t-\r\x{85}\pZ]', '_', 'g')]) AS status_label
    FROM credit_card_balance
), card_totals AS (
    SELECT sk_id_prev, status_label,
        sum(if(months_balance >= -3, COLUMNS('^(amt|cnt)_.*'), NULL)) AS "vl_tot_\0_u3m_cred_card",
        sum(if(months_balance >= -6, COLUMNS('^(amt|cnt)_.*'), NULL)) AS "vl_tot_\0_u6m_cred_card",
        sum(if(months_balance >= -12, COLUMNS('^(amt|cnt)_.*'), NULL)) AS "vl_tot_\0_u12m_cred_card",
        avg(if(months_balance >= -3, COLUMNS('^(amt|cnt)_.*'), NULL)) AS "vl_med_\0_u3m_cred_card",
        avg(if(months_balance >= -6, COLUMNS('^(amt|cnt)_.*'), NULL)) AS "vl_med_\0_u6m_cred_card",
        avg(if(months_balance >= -12, COLUMNS('^(amt|cnt)_.*'), NULL)) AS "vl_med_\0_u12m_cred_card",
        sum(if(months_balance >= -3, COLUMNS('^sk_dpd.*'), NULL)) AS "qt_tot_\0_u3m_cred_card",
        sum(if(months_balance >= -6, COLUMNS('^sk_dpd.*'), NULL)) AS "qt_tot_\0_u6m_cred_card",
        sum(if(months_balance >= -12, COLUMNS('^sk_dpd.*'), NULL)) AS "qt_tot_\0_u12m_cred_card",
        avg(if(months_balance >= -3, COLUMNS('^sk_dpd.*'), NULL)) AS "qt_med_\0_u3m_cred_card",
        avg(if(months_balance >= -6, COLUMNS('^sk_dpd.*'), NULL)) AS "qt_med_\0_u6m_cred_card",
        avg(if(months_balance >= -12, COLUMNS('^sk_dpd.*'), NULL)) AS "qt_med_\0_u12m_cred_card"
    FROM card_months WHERE status_label IS NOT NULL GROUP BY sk_id_prev, status_label
), credit_card_book AS (
    SELECT sk_id_prev, status_label, COLUMNS('_tot_(cnt|sk)')::BIGINT,
           round(COLUMNS('_med_|_tot_amt')::DECIMAL(18, 7), 2)::DOUBLE
    FROM card_totals
)
