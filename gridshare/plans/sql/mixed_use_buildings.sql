-- Building rows for each assumed percent of housing in mixed use, with the layer that each row's shape is from.
WITH places AS (
    SELECT res_percent, 'footprints' AS layer, objectid::VARCHAR AS original_id, census_block_geoid, landuse,
        building_area_sqm, coalesce(COLUMNS('_weight$'), 1)
    FROM mixed_use_weights
    UNION ALL
    SELECT unnest([50, 65, 80, 95]), 'block_shapes', geoid, geoid, NULL, 0, 1, 1
    FROM clean_blocks
    ANTI JOIN mixed_use_weights ON census_block_geoid = geoid
), labelled AS (
    SELECT * REPLACE (coalesce(landuse, 'Block Geometry Fallback') AS landuse) FROM places
)
SELECT p.*, median_income AS expected_median_income,
    res_weight * COLUMNS('^(pop_total|pop_white|households|hh_)'),
    res_weight * COLUMNS('^(income|pop_25|bachelors|work|drove|carpooled|took)'),
    job_weight * COLUMNS('^jobs_')
FROM labelled p
JOIN apportion_to_blocks b ON b.geoid = census_block_geoid
WHERE greatest(b.pop_total, b.jobs_total) > 0 OR landuse != 'Block Geometry Fallback'
