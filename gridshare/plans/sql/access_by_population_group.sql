WITH members AS (
    SELECT car_jobs, transit_jobs, upgrade_jobs,
        unnest(['all', 'white_alone', 'non_white', 'no_car_households',
            'workers', 'transit_commuters', 'bachelors_plus']) AS population_group,
        unnest([pop_total, pop_white_alone_total, pop_total - pop_white_alone_total, hh_no_car_total,
            workers_16_plus_total, took_transit_total, bachelors_plus_total]) AS people
    FROM (SELECT 1)
    LEFT JOIN hex_access ON true
)
SELECT population_group, coalesce(sum(people), 0) AS group_size,
    sum(people * COLUMNS('(.*)_jobs$')) / nullif(sum(people), 0) AS "\1_mean",
    sum(if(upgrade_jobs - transit_jobs > 0.001, people, 0)) / nullif(group_size, 0) AS share_gaining,
    sum(if(transit_jobs - upgrade_jobs > 0.001, people, 0)) / nullif(group_size, 0) AS share_losing
FROM members
GROUP BY population_group
