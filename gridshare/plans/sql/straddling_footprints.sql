SELECT id_a::BIGINT AS objectid, count(*)::INTEGER AS block_count, list(id_b ORDER BY id_b) AS geoids
FROM meeting_shapes
WHERE layer_a = 'footprints' AND layer_b = 'block_shapes'
GROUP BY id_a
HAVING count(*) > 1
