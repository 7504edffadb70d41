WITH typed AS (
    SELECT 'application_train' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM application_train
    UNION ALL BY NAME
    SELECT 'installments_payments' AS table_name, [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM installments_payments
), ranges AS (
    SELECT table_name, feature, lower(replace(cell[1], 'INTEGER', 'INT')) AS declared,
           min(cell[2]::DOUBLE) AS min_value, max(cell[2]::DOUBLE) AS max_value
    FROM typed UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE table_name)))
    WHERE cell[1] IN ('INTEGER', 'BIGINT', 'DOUBLE') GROUP BY ALL
)
SELECT table_name, feature, min_value, max_value,
       CASE WHEN min_value IS NULL THEN declared
            WHEN declared = 'double' THEN if(greatest(-min_value, max_value) < 3.4028235e38, 'float', 'double')
            WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type,
       if(narrow_type IN ('tinyint', 'smallint'), 'int', narrow_type) AS standard_type
FROM ranges
