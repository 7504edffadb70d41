SELECT grouping(kind) = 1 AS is_total, if(grouping(kind) = 1, 'Total', kind) AS name_contract_type,
       name_contract_status, count(*) AS volume,
       if(grouping(kind) = 1, 100, 100 * count(*) / max(count(*)) OVER ()) AS percentage
FROM (SELECT name_contract_type AS kind, name_contract_status FROM previous_application)
WHERE kind IS NOT NULL AND name_contract_status IS NOT NULL
GROUP BY GROUPING SETS ((kind, name_contract_status), ())
