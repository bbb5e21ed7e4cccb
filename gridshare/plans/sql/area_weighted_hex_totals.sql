WITH parts AS (
    SELECT id_b AS grid_id, sqm / area_sqm AS part, pop_total, jobs_total
    FROM common_areas
    JOIN measure_shapes ON layer = layer_a AND feature_id = id_a
    JOIN clean_blocks ON geoid = id_a
    WHERE layer_a = 'block_shapes' AND layer_b = 'hex_grid' AND sqm > 0.01
)
SELECT grid_id, count(part) AS block_count,
    coalesce(sum(part * pop_total), 0) AS pop_total, coalesce(sum(part * jobs_total), 0) AS jobs_total
FROM hex_grid
LEFT JOIN parts USING (grid_id)
GROUP BY grid_id
