-- include installments_book
,
-- include pos_cash_book
,
-- include credit_card_book
, labelled_sources AS (
    FROM pos_cash_book UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^(qt|vl)_')))
    UNION ALL FROM credit_card_book UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^(qt|vl)_')))
), sources AS (
    SELECT sk_id_prev, value,
           if(status_label = 'all', name, regexp_extract(name, '.*_u\d+m_') || status_label
                                          || regexp_extract(name, '_(pos_cash|cred_card)$')) AS source
    FROM labelled_sources
    UNION ALL SELECT sk_id_prev, value, source
    FROM installments_book UNPIVOT INCLUDE NULLS (value FOR source IN (COLUMNS('^(qt|vl)_')))
    UNION ALL SELECT sk_id_prev, value, source
    FROM previous_application
    UNPIVOT INCLUDE NULLS (value FOR source IN (COLUMNS('^(amt_|rate_|hour_|nflag_|days_first|days_termination)')))
), windows (window_name, first_day) AS (VALUES ('U3M', -90), ('U6M', -180), ('U12M', -360))
, previous_features AS (
    SELECT source, first_day, regexp_matches(upper(source), 'DPD|DAY') AS takes_max,
           if(takes_max, 'QT_MAX_', 'VL_MED_') || upper(source) || '_' || window_name || '_PREV_APP' AS feature
    FROM (SELECT DISTINCT source, unnest(['U3M', 'U6M', 'U12M']) AS window_name FROM sources)
    JOIN windows USING (window_name)
), previous_cells AS (
    SELECT sk_id_curr, feature,
           round(if(takes_max, max(value), avg(value::VARCHAR::DECIMAL(30, 10)))::DECIMAL(18, 7), 2)::DOUBLE AS value
    FROM previous_application JOIN sources USING (sk_id_prev) JOIN previous_features USING (source)
    WHERE days_decision >= first_day AND sources.value IS NOT NULL
    GROUP BY sk_id_curr, feature, takes_max
), previous_counts AS (
    SELECT feature, count(value) AS filled, count(DISTINCT value) AS cardinality,
           (SELECT count(DISTINCT sk_id_curr) FROM previous_application) AS customers
    FROM previous_features LEFT JOIN previous_cells USING (feature) GROUP BY feature
), previous_profile AS (
    SELECT feature, customers - filled AS null_count, round_even(10000 * null_count / customers, 0) / 100 AS null_pct,
           cardinality, null_pct < 70 AS kept
    FROM previous_counts
)
