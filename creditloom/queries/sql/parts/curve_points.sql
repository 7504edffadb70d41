-- include training_cells
, ranges AS (
    SELECT feature, min(value) AS low, max(value) AS high, least(10, count(DISTINCT value)) AS k
    FROM numbers GROUP BY feature HAVING k > 1
), number_points AS (
    SELECT feature, bin, NULL::VARCHAR AS category, count(*) AS volume, avg(value) AS x, avg(target) AS rate
    FROM (SELECT *, len([i FOR i IN range(1, k) IF low + i * ((high - low) / k) < value]) AS bin
          FROM numbers JOIN ranges USING (feature))
    GROUP BY feature, bin
), text_points AS (
    SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS bin, value, n, bin::DOUBLE, rate
    FROM (SELECT feature, value, count(*) AS n, avg(target) AS rate FROM texts GROUP BY ALL)
    QUALIFY count(*) OVER (PARTITION BY feature) > 1
), clipped_points AS (
    SELECT *, least(greatest(rate, 1e-6), 1 - 1e-6) AS clipped, ln(clipped / (1 - clipped)) AS log_odds
    FROM (FROM number_points UNION ALL FROM text_points)
)
