WITH
-- include bivariate
SELECT * FROM bivariate
