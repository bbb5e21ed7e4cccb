SELECT grid_id, scenario,
    coalesce(sum(pow(0.5, minutes / 10) * jobs_total), 0) AS decayed_jobs,
    coalesce(sum(pow(0.5, minutes / 10) * jobs_over_40k_total), 0) AS decayed_jobs_over_40k
FROM timed_destinations
GROUP BY ALL
