, lines AS (
    SELECT feature, count(log_odds)::INT AS points,
           CASE WHEN count(log_odds) < 2 THEN NULL WHEN min(log_odds) = max(log_odds) THEN 1
                ELSE corr(log_odds, x) ^ 2 END AS r2,
           if(r2 > 0.85, 'Usar como contínua', 'Categorizar') AS advice
    FROM used_points GROUP BY feature
)
