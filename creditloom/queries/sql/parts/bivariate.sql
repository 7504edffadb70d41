-- include training_cells
-- include evidence
, hundredths AS (
    SELECT feature, bin, events, non_events,
           round_even(10000 * (events + non_events) / (all_events + all_non_events), 0) AS pct_rows,
           round_even(10000 * events / all_events, 0) AS pct_events,
           greatest(round_even(10000 * non_events / all_non_events, 0), 1) AS pct_non_events,
           round_even(10000 * events / (events + non_events), 0) AS event_pct
    FROM totals WHERE all_events > 0 AND all_non_events > 0
), with_odds AS (
    SELECT *, greatest(round_even(100 * pct_events / pct_non_events, 0), 1) AS odds,
           round(100 * ln(odds / 100)) AS ln_odds,
           if(odds = 1, 0, round_even((pct_events - pct_non_events) * ln_odds / 10000, 0)) + 0 AS iv
    FROM hundredths
), bivariate AS (
    SELECT feature, bin, events, non_events, COLUMNS('pct|odds|iv') / 100,
           sum(iv) OVER (PARTITION BY feature) / 100 AS feature_iv
    FROM with_odds
)
