flagged AS (
    SELECT sk_id_bureau, months_balance, unnest([3, 6, 9, 12]) AS span,
           if(status = 'C', 1, 0) AS status_c, if(status = '0', 1, 0) AS status_0,
           if(status = 'X', 1, 0) AS status_x, if(status = '1', 1, 0) AS status_1
    FROM bureau_balance
), by_window AS (
    SELECT sk_id_bureau, span,
        count(if(months_balance >= -span, COLUMNS('^status_.'), NULL)) AS "qt_tt_\0",
        round(avg(if(months_balance >= -span, COLUMNS('^status_.'), NULL))::DECIMAL(18, 10), 2)::DOUBLE AS "qt_med_\0",
        max(if(months_balance >= -span, COLUMNS('^status_.'), NULL)) AS "qt_max_\0",
        min(if(months_balance >= -span, COLUMNS('^status_.'), NULL)) AS "qt_min_\0"
    FROM flagged GROUP BY sk_id_bureau, span
), bureau_balance_book AS (
    SELECT sk_id_bureau,
        any_value(if(span = 3, COLUMNS('^qt_.*'), NULL)) AS "\0_u3m_bureau_bl",
        any_value(if(span = 6, COLUMNS('^qt_.*'), NULL)) AS "\0_u6m_bureau_bl",
        any_value(if(span = 9, COLUMNS('^qt_.*'), NULL)) AS "\0_u9m_bureau_bl",
        any_value(if(span = 12, COLUMNS('^qt_.*'), NULL)) AS "\0_u12m_bureau_bl"
    FROM by_window GROUP BY sk_id_bureau
)
