WITH
-- include bivariate
SELECT feature, count(*) AS bins, feature_iv AS iv, row_number() OVER (ORDER BY feature_iv DESC, feature)::INT AS place
FROM bivariate GROUP BY feature, feature_iv
