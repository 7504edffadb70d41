WITH ranked AS (
    SELECT amt_payment AS y, count(*) OVER () AS n,
           (rank() OVER (ORDER BY amt_instalment) + count(*) OVER (ORDER BY amt_instalment)) / 2 AS by_prediction,
           (rank() OVER (ORDER BY amt_payment) + count(*) OVER (ORDER BY amt_payment)) / 2 AS by_truth
    FROM installments_payments WHERE amt_payment IS NOT NULL AND amt_instalment IS NOT NULL
)
SELECT count(*) AS volume, sum(y * (2 * by_prediction - n - 1)) / nullif(count(*) * sum(y), 0) AS gini_prediction,
       sum(y * (2 * by_truth - n - 1)) / nullif(count(*) * sum(y), 0) AS gini_truth,
       gini_prediction / nullif(gini_truth, 0) AS normalized
FROM ranked
