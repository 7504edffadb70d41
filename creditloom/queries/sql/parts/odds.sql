, counts AS (
    SELECT feature, bin, sum(target)::BIGINT AS events, sum(1 - target)::BIGINT AS non_events FROM binned GROUP BY ALL
), percentages AS (
    SELECT *, round_even(10000 * events / nullif(sum(events) OVER own, 0), 0) / 100 AS pct_events,
           round_even(10000 * non_events / nullif(sum(non_events) OVER own, 0), 0) / 100 AS pct_non_events,
           round_even(10000 * events / (events + non_events), 0) / 100 AS event_pct
    FROM counts WINDOW own AS (PARTITION BY feature)
), with_odds AS (
    SELECT *, pct_events / nullif(pct_non_events, 0) AS odds,
           coalesce((pct_events - pct_non_events) / 100 * ln(nullif(odds, 0)), 0) AS iv
    FROM percentages
)
