WITH
-- include csv_fields
SELECT file_name, field_no, count(x) AS filled,
       CASE WHEN count(x) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(x, '-?[0-9]+')) AND count(try_cast(x AS INT)) = count(x) THEN 'int'
            WHEN bool_and(regexp_full_match(x, '-?[0-9]+')) AND count(try_cast(x AS BIGINT)) = count(x) THEN 'bigint'
            WHEN bool_and(regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (SELECT file_name, unnest(range(1, 18))::INT AS field_no, unnest(f) AS x
      FROM csv_fields WHERE well_formed AND len(f) = 17)
GROUP BY file_name, field_no
