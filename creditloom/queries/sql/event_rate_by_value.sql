WITH
-- include training_cells
, cells AS (
    SELECT feature, value AS category, target FROM texts
    UNION ALL SELECT feature, printf('%.4f', round_even(value, 4) + 0), target
    FROM numbers QUALIFY count(DISTINCT value) OVER (PARTITION BY feature) <= 20
)
SELECT feature, category, count(*) AS volume, sum(target)::BIGINT AS events, avg(target) AS event_rate
FROM cells GROUP BY ALL
