-- include book_cells
, coverage AS (
    SELECT sk_id_curr,
           sk_id_curr IN (SELECT sk_id_curr FROM bureau) AS in_bureau,
           sk_id_curr IN (SELECT sk_id_curr FROM previous_application) AS in_previous,
           count(*) FILTER (origin = 'bureau')::INT AS bureau_filled,
           count(*) FILTER (origin = 'previous')::INT AS previous_filled,
           sum(if(origin = 'bureau', abs(value), 0)) AS bureau_total,
           sum(if(origin = 'previous', abs(value), 0)) AS previous_total
    FROM (SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test)
    LEFT JOIN book_cells USING (sk_id_curr) GROUP BY sk_id_curr
)
