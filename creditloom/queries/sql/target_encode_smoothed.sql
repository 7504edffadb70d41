WITH
-- include filled_cells
, learned AS (
    SELECT feature, value, avg(target) AS rate, 1 / (1 + exp((20 - count(*)) / 10)) AS w
    FROM filled_texts WHERE dataset = 'train' GROUP BY ALL
), encoded AS (
    SELECT dataset, sk_id_curr, feature, coalesce(w * rate + (1 - w) * prior, prior) AS encoding
    FROM (SELECT *, (SELECT avg(target) FROM application_train) AS prior FROM filled_texts)
    LEFT JOIN learned USING (feature, value)
)
SELECT * FROM encoded
PIVOT (any_value(encoding) FOR feature IN ('occupation_type', 'organization_type', 'employer_name'))
