SELECT grid_id, hh_no_car_total, hh_no_car_pct, car_jobs, transit_jobs, upgrade_jobs,
    transit_jobs < car_jobs / 2 - 0.001 AS desert, upgrade_jobs < car_jobs / 2 - 0.001 AS desert_after_upgrade
FROM hex_access
QUALIFY hh_no_car_pct > sum(hh_no_car_total) OVER () / nullif(sum(households_total) OVER (), 0)
