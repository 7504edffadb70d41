WITH
-- include base_table_cells
, measured AS (
    SELECT feature, count(*) AS filled, count(DISTINCT value) AS n FROM numbers GROUP BY feature
    UNION ALL SELECT feature, count(*), count(DISTINCT value) FROM texts GROUP BY feature
    UNION ALL SELECT 'SK_ID_CURR', count(*), count(DISTINCT sk_id_curr) FROM application_train
    UNION ALL SELECT 'TARGET', count(*), count(DISTINCT target) FROM application_train
    UNION ALL SELECT 'APPLICATION_DATE', count(application_date), count(DISTINCT application_date)
    FROM application_train
), sized AS (
    SELECT *, (SELECT count(*) FROM application_train) AS row_count FROM features FULL JOIN measured USING (feature)
)
SELECT feature, CASE feature WHEN 'SK_ID_CURR' THEN 'ID' WHEN 'TARGET' THEN 'Target' ELSE 'Explicativa' END AS role,
       row_count - coalesce(filled, 0) AS null_count, round_even(10000 * null_count / row_count, 0) / 100 AS null_pct,
       coalesce(n, 0) AS cardinality,
       CASE WHEN NOT is_text THEN 'num' WHEN is_text THEN if(cardinality < 20, 'cat_low', 'cat_high') END AS route
FROM sized
