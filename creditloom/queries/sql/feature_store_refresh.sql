WITH
-- include book_cells
,
-- include application_cells
, credit_windows AS (
    SELECT len([span FOR span IN [3, 6, 9, 12] IF latest >= -span]) AS filled_windows
    FROM (SELECT max(months_balance) AS latest FROM bureau_balance GROUP BY sk_id_bureau)
), base_table_values AS (
    SELECT dataset FROM all_numbers WHERE value IS NOT NULL
    UNION ALL SELECT dataset FROM all_texts WHERE value IS NOT NULL
    UNION ALL SELECT dataset FROM applicants JOIN book_cells USING (sk_id_curr)
), besides_key (job, row_count, features, filled) AS (
    -- Per window, 4 counts are always filled, and 12 other features when it holds a report.
    SELECT 'book_bureau_balance', count(*), 64, sum(16 + 12 * filled_windows) FROM credit_windows
    UNION ALL SELECT 'book_bureau', count(DISTINCT sk_id_curr), count(DISTINCT feature), count(value) FROM bureau_cells
    UNION ALL SELECT 'book_' || replace(regexp_extract(source, '(pos_cash|cred_card|installments)$'), 'cred', 'credit'),
                     count(DISTINCT sk_id_prev), count(DISTINCT source), count(value)
              FROM sources WHERE regexp_full_match(source, '(qt|vl)_.*') GROUP BY 1
    UNION ALL SELECT 'book_previous', max(customers), count(*), sum(filled) FROM previous_counts
    UNION ALL SELECT 'book_previous_null_cut', max(customers), count(*) FILTER (kept), sum(if(kept, filled, 0))
              FROM previous_counts JOIN previous_profile USING (feature)
    UNION ALL SELECT 'abt_' || dataset, count(*), if(dataset = 'train', 38, 37) + (SELECT count(*) FROM book_features),
                     count(target) + count(application_date)
                     + (SELECT count(*) FROM base_table_values v WHERE v.dataset = applicants.dataset)
              FROM applicants GROUP BY dataset
)
SELECT job, row_count, (features + 1)::INT AS column_count, (filled + row_count)::BIGINT AS filled_cells
FROM besides_key
