WITH
-- include score_deciles
SELECT * FROM score_deciles
