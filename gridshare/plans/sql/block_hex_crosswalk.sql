WITH places AS (
    SELECT census_block_geoid AS geoid, 'footprints' AS layer, objectid::VARCHAR AS original_id, res_weight, job_weight
    FROM building_weights
    UNION ALL
    SELECT geoid, 'block_shapes', geoid, 1, 1 FROM block_shapes ANTI JOIN building_weights ON census_block_geoid = geoid
)
SELECT geoid, grid_id, count(*) AS point_count,
    sum(coalesce(res_weight, 1)) AS res_share, sum(coalesce(job_weight, 1)) AS job_share
FROM places
JOIN hex_matches USING (layer, original_id)
WHERE in_study_area
GROUP BY ALL
