WITH residents AS (
    SELECT b.pop_total AS people, car_jobs, transit_jobs, upgrade_jobs, unnest(['tract', 'county']) AS level,
        unnest([census_block_geoid[:11], census_block_geoid[:5]]) AS zone_id
    FROM building_rows b
    JOIN hex_matches USING (layer, original_id)
    JOIN hex_access USING (grid_id)
    WHERE b.pop_total > 0
)
SELECT level, zone_id, sum(people) AS population, sum(people * COLUMNS('(.*)_jobs$')) / sum(people) AS "\1_mean"
FROM residents
GROUP BY level, zone_id
