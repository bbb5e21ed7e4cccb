WITH blocks AS (
    SELECT state || county || tract || block AS geoid, p2_001n FROM census_blocks
), groups AS (
    SELECT state || county || tract || block_group AS geoid, b01003_001e FROM survey_groups
)
SELECT 'jobs_without_block' AS problem, w_geocode::VARCHAR AS geoid, c000::DOUBLE AS amount
FROM workplace_jobs WHERE w_geocode::VARCHAR NOT IN (SELECT geoid FROM blocks)
UNION ALL
SELECT 'block_without_shape', geoid, p2_001n
FROM blocks WHERE geoid NOT IN (SELECT geoid FROM block_shapes WHERE len(shape) > 0)
UNION ALL
SELECT 'shape_without_block', geoid, NULL
FROM block_shapes WHERE geoid NOT IN (SELECT geoid FROM blocks)
UNION ALL
SELECT 'group_without_blocks', geoid, b01003_001e
FROM groups WHERE geoid NOT IN (SELECT geoid[:12] FROM blocks)
UNION ALL
SELECT 'group_without_survey', geoid[:12], sum(p2_001n)
FROM blocks WHERE geoid[:12] NOT IN (SELECT geoid FROM groups) GROUP BY ALL
