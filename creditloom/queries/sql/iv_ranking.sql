WITH
-- include training_cells
, features AS (SELECT feature FROM all_numbers UNION SELECT feature FROM all_texts)
-- include strengths
SELECT feature, iv, strength, row_number() OVER (ORDER BY round(iv, 9) DESC, feature)::INT AS place FROM strengths
