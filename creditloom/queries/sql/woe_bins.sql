WITH
-- include training_cells
-- include evidence
SELECT feature, bin, lower_edge, upper_edge, events, non_events, woe, iv_term FROM evidence
