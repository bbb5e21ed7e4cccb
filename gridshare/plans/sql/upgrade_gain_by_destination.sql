WITH changes AS (
    SELECT *, true AS gained
    FROM (SELECT from_id, to_id FROM matrix_upgrade EXCEPT SELECT from_id, to_id FROM matrix_transit)
    UNION ALL
    SELECT *, false
    FROM (SELECT from_id, to_id FROM matrix_transit EXCEPT SELECT from_id, to_id FROM matrix_upgrade)
)
SELECT d.grid_id, d.jobs_total,
    coalesce(sum(o.pop_total) FILTER (gained), 0) AS residents_gained,
    coalesce(sum(o.pop_total) FILTER (NOT gained), 0) AS residents_lost,
    d.jobs_total * (residents_gained - residents_lost) AS person_jobs
FROM hex_rows d
LEFT JOIN changes ON to_id = d.grid_id
LEFT JOIN hex_rows o ON o.grid_id = from_id
WHERE d.jobs_total > 0
GROUP BY d.grid_id, d.jobs_total
