WITH residents AS (
    SELECT pop_total AS people, unnest(['car', 'transit', 'upgrade']) AS scenario,
        unnest([car_jobs, transit_jobs, upgrade_jobs]) AS jobs
    FROM hex_access
    WHERE pop_total > 0
), ranked AS (
    SELECT *, sum(people) OVER (PARTITION BY scenario ORDER BY jobs) / sum(people) OVER (PARTITION BY scenario) AS below
    FROM residents
), spread AS (
    SELECT scenario, sum(people) AS everyone, sum(people * jobs) / everyone AS mean_access,
        min(jobs) FILTER (below >= 0.1) AS p10, min(jobs) FILTER (below >= 0.5) AS p50,
        min(jobs) FILTER (below >= 0.9) AS p90
    FROM ranked
    GROUP BY scenario
), differences AS (
    SELECT scenario, sum(a.people * b.people * abs(a.jobs - b.jobs)) AS total
    FROM residents a
    JOIN residents b USING (scenario)
    GROUP BY scenario
)
SELECT scenario, mean_access, p10, p50, p90, total / (2 * everyone * everyone * nullif(mean_access, 0)) AS gini
FROM scenario_names
LEFT JOIN spread USING (scenario)
LEFT JOIN differences USING (scenario)
