WITH labels AS (
    SELECT desc2020, count(*) AS polygon_count, coalesce(sum(area_sqm), 0) AS area_sqm
    FROM land_use
    JOIN measure_shapes ON layer = 'land_use' AND feature_id = objectid::VARCHAR
    GROUP BY desc2020
)
SELECT desc2020 AS landuse, d.landuse IS NOT NULL AS known, coalesce(building_category, 'None') AS category,
    polygon_count, area_sqm,
    area_sqm * CASE category WHEN 'Residential' THEN 1 WHEN 'Both' THEN 0.8 ELSE 0 END AS res_area_sqm,
    area_sqm * CASE category WHEN 'Job Site' THEN 1 WHEN 'Both' THEN 0.2 ELSE 0 END AS job_area_sqm
FROM labels
LEFT JOIN landuse_categories d ON d.landuse = desc2020
