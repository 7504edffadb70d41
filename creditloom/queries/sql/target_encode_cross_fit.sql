WITH
-- include filled_cells
, cells AS (SELECT *, if(dataset = 'train', (sk_id_curr % 5 + 5) % 5, 5) AS fold FROM filled_texts)
, fitting_rows AS (
    SELECT feature, value, target, unnest([other FOR other IN range(6) IF other <> cells.fold]) AS fold
    FROM cells WHERE dataset = 'train'
), priors AS (SELECT feature, fold, avg(target) AS prior FROM fitting_rows GROUP BY ALL)
, learned AS (SELECT feature, fold, value, count(*) AS n, avg(target) AS rate FROM fitting_rows GROUP BY ALL)
, weighted AS (
    SELECT *, nullif(prior * (1 - prior), 0) AS v, n * v / (n * v + rate * (1 - rate)) AS w
    FROM cells LEFT JOIN priors USING (feature, fold) LEFT JOIN learned USING (feature, fold, value)
), encoded AS (
    SELECT dataset, sk_id_curr, feature, coalesce(w * rate + (1 - w) * prior, prior) AS encoding FROM weighted
)
SELECT * FROM encoded
PIVOT (any_value(encoding) FOR feature IN ('occupation_type', 'organization_type', 'employer_name'))
