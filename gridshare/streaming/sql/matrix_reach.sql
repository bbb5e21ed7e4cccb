SELECT scenario, from_id, count(DISTINCT to_id) AS destination_count,
    count(DISTINCT to_id) FILTER (travel_time BETWEEN 0 AND 15) AS within_15_minutes,
    count(*) - destination_count AS repeated_rows
FROM load_travel_matrices
GROUP BY scenario, from_id
