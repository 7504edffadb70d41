WITH
-- include filled_cells
, places AS (SELECT column_name AS feature, row_number() OVER () AS place FROM (DESCRIBE application_train))
, varying AS (SELECT feature, min(value) < max(value) AS varies FROM numbers GROUP BY feature)
, cells AS (FROM mean_filled JOIN places USING (feature) LEFT JOIN varying USING (feature) WHERE dataset = 'train')
, pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           corr(a.value, b.value) FILTER (a.varies AND b.varies) AS correlation,
           coalesce(abs(correlation) > 0.5, false) AS too_close
    FROM cells a JOIN cells b ON a.sk_id_curr = b.sk_id_curr AND a.place < b.place GROUP BY a.feature, b.feature
)
SELECT *, bool_or(too_close) OVER (PARTITION BY feature_b) AS b_dropped FROM pairs
