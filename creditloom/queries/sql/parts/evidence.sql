-- include decile_bins
, binned AS (
    SELECT feature, target, bin::VARCHAR AS bin,
           edges[decile_bins.bin + 1] AS lower_edge, coalesce(edges[decile_bins.bin + 2], edges[1]) AS upper_edge
    FROM decile_bins
    UNION ALL SELECT feature, target, value, NULL, NULL FROM texts
), counts AS (
    SELECT feature, bin, lower_edge, upper_edge, sum(target)::BIGINT AS events, sum(1 - target)::BIGINT AS non_events
    FROM binned GROUP BY ALL
), totals AS (
    SELECT *, sum(events) OVER own AS all_events, sum(non_events) OVER own AS all_non_events
    FROM counts WINDOW own AS (PARTITION BY feature)
), evidence AS (
    SELECT *, CASE WHEN all_events > 0 THEN if(events = 0, 1e-6, events / all_events) END AS e,
           CASE WHEN all_non_events > 0 THEN if(non_events = 0, 1e-6, non_events / all_non_events) END AS g,
           ln(e / g) AS woe, (e - g) * woe AS iv_term
    FROM totals
)
