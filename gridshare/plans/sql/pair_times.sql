-- Each pair of each scenario with its least non-negative time.
SELECT scenario, from_id, to_id, min(travel_time) AS minutes
FROM load_travel_matrices
WHERE travel_time >= 0
GROUP BY ALL
