-- Each origin's rows and the jobs at their destinations.
SELECT scenario, from_id, count(*) AS row_count, sum(COLUMNS('^(jobs|jobs_over_40k)_total')) AS "\1_access_total"
FROM load_travel_matrices
LEFT JOIN hex_rows ON grid_id = to_id
GROUP BY scenario, from_id
