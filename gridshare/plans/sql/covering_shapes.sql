-- The shapes (b) that cover a point of shape a: it is on an edge, or a ray to the east crosses an odd number
-- of the edges of one polygon's shell, and of none of its holes.
WITH boxes AS (
    SELECT *, unnest(range(floor(min_y / 200)::BIGINT, floor(max_y / 200)::BIGINT + 1)) AS band
    FROM (
        SELECT *, unnest(range(floor(min_x / 200)::BIGINT, floor(max_x / 200)::BIGINT + 1)) AS lane FROM measure_shapes
    )
), edges AS (
    SELECT *, unnest(range(floor(least(y0, y1) / 200)::BIGINT, floor(greatest(y0, y1) / 200)::BIGINT + 1)) AS band
    FROM layer_edges
), tests AS (
    SELECT p.kind, p.layer AS layer_a, p.feature_id AS id_a, b.layer AS layer_b, b.feature_id AS id_b, p.x, p.y,
        e.polygon, e.ring, x0, y0, x1, y1, (x1 - x0) * (p.y - y0) - (y1 - y0) * (p.x - x0) AS turn
    FROM probe_points p
    JOIN boxes b ON b.lane = floor(p.x / 200)::BIGINT AND b.band = floor(p.y / 200)::BIGINT
        AND p.x BETWEEN min_x AND max_x AND p.y BETWEEN min_y AND max_y
    LEFT JOIN edges e ON e.layer = b.layer AND e.feature_id = b.feature_id AND e.band = b.band
        AND p.y BETWEEN least(y0, y1) AND greatest(y0, y1)
), rings AS (
    SELECT kind, layer_a, id_a, layer_b, id_b, polygon, ring, x, y,
        bool_or(turn = 0 AND x BETWEEN least(x0, x1) AND greatest(x0, x1)) AS on_edge,
        count(*) FILTER ((y0 > y) != (y1 > y) AND turn * (y1 - y0) > 0) % 2 = 1 AS inside
    FROM tests
    GROUP BY ALL
)
SELECT DISTINCT kind, layer_a, id_a, layer_b, id_b
FROM rings
GROUP BY kind, layer_a, id_a, layer_b, id_b, polygon, x, y
HAVING bool_or(on_edge) OR max(ring) FILTER (inside) = 1
