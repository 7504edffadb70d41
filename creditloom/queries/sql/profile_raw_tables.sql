WITH typed AS (
    SELECT 'application_train' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM application_train
    UNION ALL BY NAME
    SELECT 'application_test' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM application_test
    UNION ALL BY NAME
    SELECT 'bureau' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM bureau
    UNION ALL BY NAME
    SELECT 'bureau_balance' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM bureau_balance
    UNION ALL BY NAME
    SELECT 'previous_application' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM previous_application
    UNION ALL BY NAME
    SELECT 'pos_cash_balance' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM pos_cash_balance
    UNION ALL BY NAME
    SELECT 'credit_card_balance' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM credit_card_balance
    UNION ALL BY NAME
    SELECT 'installments_payments' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM installments_payments
)
SELECT table_name, feature,
       CASE WHEN feature ^@ 'sk_id_' THEN 'ID' WHEN feature = 'target' THEN 'Target' ELSE 'Explicativa' END AS role,
       lower(replace(replace(any_value(cell[1]), 'INTEGER', 'INT'), 'VARCHAR', 'STRING')) AS data_type,
       count(*) - count(cell[2]) AS null_count, round_even(10000 * null_count / count(*), 0) / 100 AS null_pct,
       count(DISTINCT if(cell = ['DOUBLE', '-0.0'], '0.0', cell[2])) AS cardinality, null_pct > 70 AS too_sparse
FROM typed UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE table_name))) GROUP BY table_name, feature
