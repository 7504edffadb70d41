-- include evidence
, information AS (
    SELECT feature, coalesce(sum(events + non_events), 0)::BIGINT AS volume, coalesce(sum(iv_term), 0) AS iv
    FROM features LEFT JOIN evidence USING (feature) GROUP BY feature
), strengths AS (
    SELECT *, CASE WHEN iv < 0.02 THEN 'Inútil para a predição' WHEN iv < 0.1 THEN 'Preditor Fraco'
                   WHEN iv < 0.3 THEN 'Preditor Moderado' ELSE 'Preditor Forte' END AS strength
    FROM information
)
