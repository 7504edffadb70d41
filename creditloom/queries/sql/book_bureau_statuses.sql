WITH
-- include bureau_balance_book
SELECT sk_id_curr, round(avg(COLUMNS('^qt_med_.*'))::DECIMAL(18, 10), 2)::DOUBLE AS "vl_med_\0_all_bureau"
FROM (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau) LEFT JOIN bureau_balance_book USING (sk_id_bureau)
GROUP BY sk_id_curr
