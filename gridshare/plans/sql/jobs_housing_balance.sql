WITH cells AS (
    SELECT grid_id, x, y, jobs_total, households_total FROM hex_rows JOIN hex_centres USING (grid_id)
)
SELECT a.grid_id, count(*) AS cell_count,
    sum(b.jobs_total) AS nearby_jobs, sum(b.households_total) AS nearby_households,
    if(nearby_households = 0, 0, nearby_jobs / nearby_households) AS jobs_per_household
FROM cells a
JOIN cells b ON b.x BETWEEN a.x - 1500 AND a.x + 1500 AND (a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 <= 1500 ^ 2
GROUP BY a.grid_id
