applicants AS (
    SELECT 'train' AS dataset, * FROM application_train
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM application_test
), all_numbers AS (
    FROM (SELECT dataset, sk_id_curr, target,
                 COLUMNS('^(cnt|amt|region|days|own_car|flag_mobil|flag_email|years|commonarea|ext|var)')::DOUBLE
          FROM applicants)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, sk_id_curr, target))))
), all_texts AS (
    FROM (SELECT dataset, sk_id_curr, target, COLUMNS('^(name|code|flag_own|occupation|organization|walls|employer)')
          FROM applicants)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, sk_id_curr, target))))
)
