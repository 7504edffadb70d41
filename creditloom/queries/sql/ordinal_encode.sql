WITH
-- include application_cells
SELECT dataset, sk_id_curr,
       list_position(['Primary', 'Secondary', 'Technical', 'Graduate', 'Postgraduate'], name_education_type) - 1
           AS education_code,
       list_position(['N', 'Y'], flag_own_car) - 1 AS own_car_code,
       education_code IS NULL OR own_car_code IS NULL AS rejected
FROM applicants
