-- Every hex and scenario with each known destination's time and jobs, or with nulls if it has none.
SELECT s.grid_id, s.scenario, minutes, jobs_total, jobs_over_40k_total
FROM hex_scenarios s
LEFT JOIN (SELECT * FROM pair_times JOIN hex_rows ON grid_id = to_id) d
    ON from_id = s.grid_id AND d.scenario = s.scenario
