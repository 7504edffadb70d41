WITH flagged AS (
    SELECT sk_id_bureau, months_balance,
        (status IS NOT DISTINCT FROM 'C')::INT AS is_c,
        (status IS NOT DISTINCT FROM '0')::INT AS is_0,
        (status IS NOT DISTINCT FROM 'X')::INT AS is_x,
        (status IS NOT DISTINCT FROM '1')::INT AS is_1
    FROM bureau_balance
)
SELECT sk_id_bureau,
    (sum(is_c) FILTER (months_balance >= -3))::BIGINT AS qt_tot_status_c_u3m_bureau_bl,
    (sum(is_0) FILTER (months_balance >= -3))::BIGINT AS qt_tot_status_0_u3m_bureau_bl,
    (sum(is_x) FILTER (months_balance >= -3))::BIGINT AS qt_tot_status_x_u3m_bureau_bl,
    (sum(is_1) FILTER (months_balance >= -3))::BIGINT AS qt_tot_status_1_u3m_bureau_bl,
    (sum(is_c) FILTER (months_balance >= -6))::BIGINT AS qt_tot_status_c_u6m_bureau_bl,
    (sum(is_0) FILTER (months_balance >= -6))::BIGINT AS qt_tot_status_0_u6m_bureau_bl,
    (sum(is_x) FILTER (months_balance >= -6))::BIGINT AS qt_tot_status_x_u6m_bureau_bl,
    (sum(is_1) FILTER (months_balance >= -6))::BIGINT AS qt_tot_status_1_u6m_bureau_bl,
    (sum(is_c) FILTER (months_balance >= -9))::BIGINT AS qt_tot_status_c_u9m_bureau_bl,
    (sum(is_0) FILTER (months_balance >= -9))::BIGINT AS qt_tot_status_0_u9m_bureau_bl,
    (sum(is_x) FILTER (months_balance >= -9))::BIGINT AS qt_tot_status_x_u9m_bureau_bl,
    (sum(is_1) FILTER (months_balance >= -9))::BIGINT AS qt_tot_status_1_u9m_bureau_bl,
    (sum(is_c) FILTER (months_balance >= -12))::BIGINT AS qt_tot_status_c_u12m_bureau_bl,
    (sum(is_0) FILTER (months_balance >= -12))::BIGINT AS qt_tot_status_0_u12m_bureau_bl,
    (sum(is_x) FILTER (months_balance >= -12))::BIGINT AS qt_tot_status_x_u12m_bureau_bl,
    (sum(is_1) FILTER (months_balance >= -12))::BIGINT AS qt_tot_status_1_u12m_bureau_bl
FROM flagged
GROUP BY sk_id_bureau
