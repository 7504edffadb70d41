WITH
-- include coverage
SELECT * FROM (SELECT sk_id_curr, target FROM application_train) JOIN coverage USING (sk_id_curr)
