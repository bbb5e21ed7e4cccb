SELECT id_a AS grid_id, coalesce(building_category, 'None') AS category,
    sum(sqm) AS area_sqm, sum(sqm) / max(h.area_sqm) AS share
FROM common_areas
JOIN measure_shapes h ON layer = layer_a AND feature_id = id_a
JOIN land_use ON objectid::VARCHAR = id_b
LEFT JOIN landuse_categories ON landuse = desc2020
WHERE layer_a = 'hex_grid' AND layer_b = 'land_use'
GROUP BY ALL
HAVING sum(sqm) > 0.01
