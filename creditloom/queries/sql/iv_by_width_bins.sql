WITH cells AS (
    SELECT feature, value, target, min(value) OVER own AS low, max(value) OVER own AS high
    FROM (FROM bureau UNPIVOT (value FOR feature IN (days_credit, amt_credit_sum, credit_day_overdue)))
    JOIN application_train USING (sk_id_curr) WINDOW own AS (PARTITION BY feature)
), binned AS (
    SELECT *, len([i FOR i IN range(1, 10) IF low + i * ((high - low) / 10) < value])::INT AS bin FROM cells
)
-- include odds
SELECT * FROM with_odds
