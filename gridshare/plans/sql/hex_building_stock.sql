SELECT h.feature_id AS grid_id, count(objectid) AS footprint_count, coalesce(sum(f.area_sqm), 0) AS built_area_sqm,
    max(f.area_sqm) AS largest_area_sqm, built_area_sqm / nullif(h.area_sqm, 0) AS built_share
FROM measure_shapes h
LEFT JOIN point_matches ON layer_a = 'footprints' AND layer_b = 'hex_grid' AND id_b = h.feature_id
LEFT JOIN footprint_areas f ON objectid::VARCHAR = id_a
WHERE h.layer = 'hex_grid'
GROUP BY h.feature_id, h.area_sqm
