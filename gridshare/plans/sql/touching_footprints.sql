SELECT try_cast(id_a AS BIGINT) AS objectid_a, try_cast(id_b AS BIGINT) AS objectid_b
FROM meeting_shapes
WHERE layer_a = 'footprints' AND layer_b = 'footprints' AND objectid_a < objectid_b
