SELECT grid_id, shape
FROM hex_grid
WHERE grid_id IN (SELECT id_a FROM meeting_shapes WHERE layer_a = 'hex_grid' AND layer_b = 'land_use')
