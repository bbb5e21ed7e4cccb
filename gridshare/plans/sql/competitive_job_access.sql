WITH pairs AS (
    SELECT scenario, from_id AS grid_id, d.jobs_total,
        sum(o.workers_16_plus_total) OVER (PARTITION BY scenario, to_id) AS competitors
    FROM (SELECT DISTINCT scenario, from_id, to_id FROM load_travel_matrices)
    JOIN hex_rows o ON o.grid_id = from_id
    JOIN hex_rows d ON d.grid_id = to_id
)
SELECT grid_id, scenario, sum(if(competitors > 0, jobs_total / competitors, 0)) AS jobs_per_worker
FROM hex_scenarios
LEFT JOIN pairs USING (grid_id, scenario)
GROUP BY ALL
