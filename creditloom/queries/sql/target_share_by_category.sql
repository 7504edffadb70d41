WITH
-- include training_cells
SELECT feature, value AS category, sum(1 - target)::BIGINT AS count_0, sum(target)::BIGINT AS count_1,
       avg(1 - target) AS share_0, avg(target) AS share_1
FROM texts GROUP BY feature, value QUALIFY count(*) OVER (PARTITION BY feature) <= 10
