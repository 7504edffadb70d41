WITH grouped AS (
    SELECT feature, strftime(application_date, '%Y%m')::INT AS cohort,
           coalesce(group_name, category) AS group_name, target
    FROM (FROM application_train UNPIVOT (category FOR feature IN (organization_type, occupation_type)))
    LEFT JOIN category_groups USING (feature, category)
)
SELECT feature, cohort, group_name, count(*) AS volume, sum(target)::BIGINT AS events, avg(target) AS event_rate,
       sum(count(*)) OVER (PARTITION BY feature, cohort)::BIGINT AS cohort_volume
FROM grouped WHERE cohort IS NOT NULL GROUP BY feature, cohort, group_name
