WITH errors AS (
    SELECT if((sk_id_curr % 10 + 10) % 10 >= 7, 'test', 'train') AS split, amt_payment AS y,
           amt_payment - amt_instalment AS e
    FROM installments_payments
)
SELECT split, count(*) AS volume, count(*) FILTER (y = 0) AS zero_rows,
       if(min(y) < max(y), 1 - avg(e * e) / var_pop(y), NULL) AS r2, avg(abs(e)) AS mae, avg(e * e) AS mse,
       sqrt(avg(e * e)) AS rmse, 100 * avg(abs(e / nullif(y, 0))) AS mape
FROM errors WHERE e IS NOT NULL GROUP BY split
