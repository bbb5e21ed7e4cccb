-- The building table without its row numbers, whose order is open, and with the layer that each shape is from.
SELECT original_id, shape, b.* EXCLUDE (res_percent, original_id)
FROM mixed_use_buildings b
LEFT JOIN layer_shapes s ON s.layer = b.layer AND feature_id = original_id
WHERE res_percent = 80
