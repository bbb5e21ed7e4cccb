-- The access table with each scenario's reachable jobs as 0 where they are null.
SELECT *,
    coalesce(car_jobs_access_total, 0) AS car_jobs,
    coalesce(transit_jobs_access_total, 0) AS transit_jobs,
    coalesce(g_jobs_access_total, 0) AS upgrade_jobs
FROM access_rows
