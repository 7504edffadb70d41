WITH
-- include score_deciles
SELECT * FROM (
    SELECT score_name, decile, COLUMNS('volume|event_.*') AS "\0_train" FROM score_deciles WHERE split = 'train'
) JOIN (
    SELECT score_name, decile, COLUMNS('volume|event_.*') AS "\0_test" FROM score_deciles WHERE split = 'test'
) USING (score_name, decile)
