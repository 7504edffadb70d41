SELECT feature, cohort, category, count(*) AS volume, sum(target)::BIGINT AS events, avg(target) AS event_rate,
       sum(count(*)) OVER (PARTITION BY feature, cohort)::BIGINT AS cohort_volume
FROM (SELECT strftime(application_date, '%Y%m')::INT AS cohort, target, name_education_type, occupation_type,
             region_rating_client::VARCHAR AS region_rating_client FROM application_train)
UNPIVOT (category FOR feature IN (name_education_type, occupation_type, region_rating_client))
WHERE cohort IS NOT NULL GROUP BY feature, cohort, category
