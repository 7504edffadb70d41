matched AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw_fields
    FROM bureau_csv_lines WHERE line_no <> 1 AND line_text <> ''
), csv_fields AS (
    SELECT *, array_to_string(raw_fields, ',') = line_text AS well_formed,
           [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '') FOR field IN raw_fields] AS f
    FROM matched
)
