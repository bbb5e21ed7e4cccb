-- The middle of the bounding box of every hex with ground.
SELECT feature_id AS grid_id, (min_x + max_x) / 2 AS x, (min_y + max_y) / 2 AS y
FROM measure_shapes
WHERE layer = 'hex_grid' AND vertex_count > 0
