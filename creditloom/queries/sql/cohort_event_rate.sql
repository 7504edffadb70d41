SELECT strftime(application_date, '%Y%m')::INT AS cohort, count(*) AS volume, sum(target)::BIGINT AS events,
       avg(target) AS event_rate, 1 - avg(target) AS non_event_rate
FROM application_train GROUP BY cohort
