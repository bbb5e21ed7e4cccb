WITH shares AS (
    SELECT if(objectid IS NULL, 'block_shapes', 'footprints') AS layer,
        coalesce(objectid::VARCHAR, geoid) AS original_id,
        1 / count(*) OVER (PARTITION BY geoid) AS even, res_weight, job_weight, pop_total, households_total, jobs_total
    FROM apportion_to_blocks
    LEFT JOIN building_weights ON census_block_geoid = geoid
), homes AS (
    SELECT layer, original_id, min(grid_id) AS grid_id FROM hex_matches GROUP BY ALL
)
SELECT grid_id,
    sum(coalesce(res_weight, even) * coalesce(pop_total, 0)) AS pop_total,
    sum(coalesce(res_weight, even) * households_total) AS households_total,
    sum(coalesce(job_weight, even) * jobs_total) AS jobs_total
FROM shares
LEFT JOIN homes USING (layer, original_id)
GROUP BY grid_id
