WITH
-- include coverage
SELECT * FROM (SELECT sk_id_curr FROM application_test) JOIN coverage USING (sk_id_curr)
