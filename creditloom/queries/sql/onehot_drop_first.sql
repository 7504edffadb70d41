WITH
-- include application_cells
, cells AS (
    SELECT dataset, sk_id_curr, unnest(range(5)) AS place,
           unnest([name_contract_type, code_gender, name_income_type, name_housing_type, NULL]) AS text,
           unnest([NULL, NULL, NULL, NULL, region_rating_client]) AS number
    FROM applicants
), levels AS (
    SELECT *, row_number() OVER (PARTITION BY place ORDER BY text NULLS LAST, number NULLS LAST) AS level_no
    FROM (SELECT DISTINCT place, text, number FROM cells WHERE dataset = 'train')
)
SELECT dataset, sk_id_curr,
       coalesce(list((c.text IS NOT DISTINCT FROM l.text AND c.number IS NOT DISTINCT FROM l.number)::INT
                     ORDER BY place, level_no) FILTER (level_no > 1), []) AS indicators
FROM cells c JOIN levels l USING (place) GROUP BY dataset, sk_id_curr
