WITH
-- include csv_fields
, checked AS (
    SELECT line_id, f, CASE
        WHEN well_formed IS NOT true THEN 'quotes'
        WHEN len(f) <> 17 THEN 'fields'
        WHEN len([x FOR x IN f[1:2]
                  IF NOT (regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL) AND x <> '']) > 0
          OR len([x FOR x IN f[5:8] || [f[10], f[16]]
                  IF NOT (regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS INT) IS NOT NULL) AND x <> '']) > 0
          OR len([x FOR x IN f[11:14] || [f[9], f[17]]
                  IF NOT (regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?') AND isfinite(try_cast(x AS DOUBLE)))]) > 0
            THEN 'type'
        WHEN f[1] IS NULL OR f[2] IS NULL THEN 'key' END AS problem
    FROM csv_fields
)
SELECT line_id, problem, v[1]::BIGINT AS sk_id_bureau, v[2]::BIGINT AS sk_id_curr, v[3] AS credit_active,
       v[4] AS credit_currency, v[5]::INT AS days_credit, v[6]::INT AS credit_day_overdue,
       v[7]::INT AS days_credit_enddate, v[8]::INT AS days_enddate_fact, v[9]::DOUBLE AS amt_credit_max_overdue,
       v[10]::INT AS cnt_credit_prolong, v[11]::DOUBLE AS amt_credit_sum, v[12]::DOUBLE AS amt_credit_sum_debt,
       v[13]::DOUBLE AS amt_credit_sum_limit, v[14]::DOUBLE AS amt_credit_sum_overdue, v[15] AS credit_type,
       v[16]::INT AS days_credit_update, v[17]::DOUBLE AS amt_annuity
FROM (SELECT *, if(problem IS NULL, f, NULL) AS v FROM checked)
