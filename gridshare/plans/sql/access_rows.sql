-- The access table without its row numbers, whose order is open.
WITH wide AS (
    SELECT from_id AS grid_id,
        max(if(scenario = 'car', COLUMNS('^jobs.*'), NULL)) AS "car_\0",
        max(if(scenario = 'transit', COLUMNS('^jobs.*'), NULL)) AS "transit_\0",
        max(if(scenario = 'upgrade', COLUMNS('^jobs.*'), NULL)) AS "g_\0"
    FROM origin_access
    GROUP BY from_id
)
SELECT *,
    car_jobs_access_total - transit_jobs_access_total AS modal_gap,
    car_jobs_access_total - g_jobs_access_total AS modal_gap_g,
    g_jobs_access_total - transit_jobs_access_total AS access_improvement
FROM hex_rows
LEFT JOIN wide USING (grid_id)
