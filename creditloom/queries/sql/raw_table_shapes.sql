WITH ids (table_name, column_count, key, customer) AS (
    SELECT 'application_train', 39, sk_id_curr, sk_id_curr FROM application_train
    UNION ALL SELECT 'application_test', 38, sk_id_curr, sk_id_curr FROM application_test
    UNION ALL SELECT 'bureau', 17, sk_id_bureau, sk_id_curr FROM bureau
    UNION ALL SELECT 'bureau_balance', 3, sk_id_bureau, NULL FROM bureau_balance
    UNION ALL SELECT 'previous_application', 31, sk_id_prev, sk_id_curr FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', 8, sk_id_prev, sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', 12, sk_id_prev, sk_id_curr FROM credit_card_balance
    UNION ALL SELECT 'installments_payments', 8, sk_id_prev, sk_id_curr FROM installments_payments
)
SELECT table_name, count(*) AS row_count, column_count, count(DISTINCT key) AS distinct_keys,
       nullif(count(DISTINCT customer), 0) AS distinct_customers, count(DISTINCT key) = count(*) AS key_is_unique
FROM ids GROUP BY table_name, column_count
