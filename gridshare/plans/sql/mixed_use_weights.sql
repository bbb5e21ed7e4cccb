-- Building weights for each assumed percent of housing in mixed use. Lists hold the areas of tiers 1 to 3.
WITH placed AS (
    SELECT objectid, census_block_geoid, landuse, coalesce(building_category, 'None') AS category,
        building_area_sqm AS a, unnest([50, 65, 80, 95]) AS res_percent
    FROM enrich_footprints
    LEFT JOIN landuse_categories USING (landuse)
    WHERE census_block_geoid IS NOT NULL
), tiered AS (
    SELECT *, a * (category = 'Both')::INTEGER / 100 AS mixed, a * (category != 'None')::INTEGER AS used,
        [a * (category = 'Residential')::INTEGER + mixed * res_percent, used, a] AS res,
        [a * (category = 'Job Site')::INTEGER + mixed * (100 - res_percent), used, a] AS job
    FROM placed
), blocks AS (
    SELECT census_block_geoid, res_percent,
        [sum(res[1]), sum(used), sum(a)] AS res_sums, [sum(job[1]), sum(used), sum(a)] AS job_sums
    FROM tiered
    GROUP BY ALL
)
SELECT res_percent, objectid, census_block_geoid, landuse, category, a AS building_area_sqm,
    coalesce(list_position([total > 0 FOR total IN res_sums], true), 4) AS res_tier,
    coalesce(list_position([total > 0 FOR total IN job_sums], true), 4) AS job_tier,
    res[res_tier] / res_sums[res_tier] AS res_weight,
    job[job_tier] / job_sums[job_tier] AS job_weight
FROM tiered
JOIN blocks USING (census_block_geoid, res_percent)
