-- The hexes that cover the point of each footprint and block, and whether each is in the study area.
SELECT layer_a AS layer, id_a AS original_id, id_b AS grid_id, s.grid_id IS NOT NULL AS in_study_area
FROM point_matches
LEFT JOIN study_area_hexes s ON s.grid_id = id_b
WHERE layer_b = 'hex_grid'
