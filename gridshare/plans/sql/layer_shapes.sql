-- Every shape of the four layers.
SELECT 'footprints' AS layer, objectid::VARCHAR AS feature_id, shape FROM footprints
UNION ALL SELECT 'block_shapes', geoid, shape FROM block_shapes
UNION ALL SELECT 'land_use', objectid::VARCHAR, shape FROM land_use
UNION ALL SELECT 'hex_grid', grid_id, shape FROM hex_grid
