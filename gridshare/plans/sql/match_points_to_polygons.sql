SELECT objectid, layer, id_b AS feature_id
FROM (SELECT objectid, unnest(['block_shapes', 'land_use', 'hex_grid']) AS layer FROM footprints)
LEFT JOIN point_matches ON layer_a = 'footprints' AND id_a = objectid::VARCHAR AND layer_b = layer
