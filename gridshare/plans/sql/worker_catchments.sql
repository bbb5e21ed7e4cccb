WITH pairs AS (
    SELECT DISTINCT scenario, to_id AS grid_id, from_id, workers_16_plus_total, hh_no_car_total
    FROM load_travel_matrices
    JOIN hex_rows h ON h.grid_id = from_id
)
SELECT grid_id, scenario, count(from_id) AS origin_count,
    coalesce(sum(workers_16_plus_total), 0) AS workers, coalesce(sum(hh_no_car_total), 0) AS no_car_households
FROM hex_scenarios
LEFT JOIN pairs USING (grid_id, scenario)
GROUP BY ALL
