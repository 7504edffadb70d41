WITH cells (feature, category) AS (
    SELECT 'status', status FROM bureau_balance
    UNION ALL SELECT 'credit_active', upper(credit_active) FROM bureau
    UNION ALL SELECT 'credit_currency', upper(credit_currency) FROM bureau
)
SELECT feature, category, count(*) AS volume,
       round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY feature)) / 100 AS vol_percent
FROM cells GROUP BY feature, category
