WITH reached AS (
    SELECT *, sum(jobs_total) OVER (PARTITION BY grid_id, scenario ORDER BY minutes) + 1e-6 AS jobs
    FROM timed_destinations
)
SELECT grid_id, scenario,
    min(minutes) FILTER (jobs >= 100) AS minutes_to_100,
    min(minutes) FILTER (jobs >= 1000) AS minutes_to_1000,
    min(minutes) FILTER (jobs >= 10000) AS minutes_to_10000
FROM reached
GROUP BY ALL
