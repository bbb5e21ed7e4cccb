SELECT census_block_geoid[:5] AS county, landuse, count(*) AS row_count,
    coalesce(sum(COLUMNS(['building_area_sqm', 'pop_total', 'households_total', 'jobs_total'])), 0)
FROM building_rows
GROUP BY county, landuse
