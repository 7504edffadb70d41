payments AS (
    SELECT sk_id_prev, COLUMNS('^days_'), COLUMNS('^amt_')::VARCHAR::DECIMAL(30, 10), days_instalment AS day
    FROM installments_payments
), installments_book AS (
    SELECT sk_id_prev,
        max(if(day >= -90, COLUMNS('^days_.*'), NULL)) AS "qt_max_\0_u3m_installments",
        min(if(day >= -90, COLUMNS('^days_.*'), NULL)) AS "qt_min_\0_u3m_installments",
        max(if(day >= -180, COLUMNS('^days_.*'), NULL)) AS "qt_max_\0_u6m_installments",
        min(if(day >= -180, COLUMNS('^days_.*'), NULL)) AS "qt_min_\0_u6m_installments",
        max(if(day >= -360, COLUMNS('^days_.*'), NULL)) AS "qt_max_\0_u12m_installments",
        min(if(day >= -360, COLUMNS('^days_.*'), NULL)) AS "qt_min_\0_u12m_installments",
        round(sum(if(day >= -90, COLUMNS('^amt_.*'), NULL)), 2)::DOUBLE AS "vl_tot_\0_u3m_installments",
        round(sum(if(day >= -180, COLUMNS('^amt_.*'), NULL)), 2)::DOUBLE AS "vl_tot_\0_u6m_installments",
        round(sum(if(day >= -360, COLUMNS('^amt_.*'), NULL)), 2)::DOUBLE AS "vl_tot_\0_u12m_installments",
        round(avg(if(day >= -90, COLUMNS('^amt_.*'), NULL))::DECIMAL(18, 7), 2)::DOUBLE
            AS "vl_med_\0_u3m_installments",
        round(avg(if(day >= -180, COLUMNS('^amt_.*'), NULL))::DECIMAL(18, 7), 2)::DOUBLE
            AS "vl_med_\0_u6m_installments",
        round(avg(if(day >= -360, COLUMNS('^amt_.*'), NULL))::DECIMAL(18, 7), 2)::DOUBLE
            AS "vl_med_\0_u12m_installments"
    FROM payments GROUP BY sk_id_prev
)
