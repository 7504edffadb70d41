WITH
-- include application_cells
, places AS (SELECT column_name AS feature, row_number() OVER () AS place FROM (DESCRIBE application_train))
, cells AS (FROM all_texts WHERE feature <> 'employer_name')
, levels AS (
    SELECT feature, value, (row_number() OVER (ORDER BY place, value NULLS LAST) - 1)::INT AS slot,
           feature || '_' || coalesce(value, 'nan') AS indicator
    FROM (SELECT DISTINCT feature, value FROM cells WHERE dataset = 'train') JOIN places USING (feature)
)
SELECT dataset, sk_id_curr, c.feature, slot, indicator
FROM cells c LEFT JOIN levels l ON c.feature = l.feature AND c.value IS NOT DISTINCT FROM l.value
