SELECT grid_id, scenario, budget_minutes,
    count(*) FILTER (minutes <= budget_minutes) AS destination_count,
    coalesce(sum(jobs_total) FILTER (minutes <= budget_minutes), 0) AS jobs_reached
FROM (SELECT *, unnest([10, 15, 20, 25, 30]) AS budget_minutes FROM timed_destinations)
GROUP BY ALL
