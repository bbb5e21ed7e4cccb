-- The points that are looked up in shapes: interior points, and one corner of every ring.
SELECT 'interior' AS kind, layer, feature_id, x, y FROM interior_points WHERE x IS NOT NULL
UNION ALL
SELECT DISTINCT 'corner', layer, feature_id, x0, y0 FROM layer_edges WHERE step = 1
