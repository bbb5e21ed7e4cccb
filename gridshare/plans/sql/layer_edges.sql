-- Every edge of every ring, from (x0, y0) to (x1, y1). Ring 1 is a shell.
WITH polygons AS (
    SELECT layer, feature_id, unnest(shape) AS rings, generate_subscripts(shape, 1) AS polygon FROM layer_shapes
), rings AS (
    SELECT layer, feature_id, polygon, unnest(rings) AS points, generate_subscripts(rings, 1) AS ring FROM polygons
), steps AS (
    SELECT layer, feature_id, polygon, ring, points[1] AS origin,
        unnest(points[:-2]) AS p, unnest(points[2:]) AS q, generate_subscripts(points[2:], 1) AS step
    FROM rings
)
SELECT layer, feature_id, polygon, ring, step, p.x AS x0, p.y AS y0, q.x AS x1, q.y AS y1,
    ((p.x - origin.x) * (q.y - origin.y) - (q.x - origin.x) * (p.y - origin.y)) / 2 AS swept
FROM steps
