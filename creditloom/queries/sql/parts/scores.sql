scores AS (
    SELECT score_name, score, sk_id_curr, target,
           if((sk_id_curr % 10 + 10) % 10 >= 7, 'test', 'train') AS split,
           strftime(application_date, '%Y%m')::INT AS cohort
    FROM application_train UNPIVOT (score FOR score_name IN (ext_score_1, ext_score_2, ext_score_3))
)
