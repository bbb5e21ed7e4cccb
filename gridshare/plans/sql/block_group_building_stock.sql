SELECT blockgroupid, count(*) AS footprint_count, sum(area_sqm) AS total_area_sqm, median(area_sqm) AS median_area_sqm,
    b25044_001e AS households, if(households > 0, total_area_sqm / households, NULL) AS area_per_household
FROM footprint_areas
LEFT JOIN survey_groups ON state || county || tract || block_group = blockgroupid
GROUP BY blockgroupid, b25044_001e
