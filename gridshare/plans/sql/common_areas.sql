-- The area that two valid shapes share: a signed sum of the areas between every two of their edges.
WITH edges AS (
    SELECT *, least(x0, x1) AS west, greatest(x0, x1) AS east, (y1 - y0) / (x1 - x0) AS slope,
        adds * sign(signed_area) * sign(x1 - x0) AS side
    FROM layer_edges
    JOIN ring_areas USING (layer, feature_id, polygon, ring)
    WHERE x0 != x1
), near AS (
    SELECT DISTINCT a.layer AS layer_a, a.feature_id AS id_a, b.layer AS layer_b, b.feature_id AS id_b
    FROM measure_shapes a
    JOIN measure_shapes b ON a.min_x < b.max_x AND b.min_x < a.max_x AND a.min_y < b.max_y AND b.min_y < a.max_y
), gaps AS (
    SELECT near.*, a.side * b.side AS sides, greatest(a.west, b.west) AS start, least(a.east, b.east) AS finish,
        a.y0 - b.y0 + a.slope * (start - a.x0) - b.slope * (start - b.x0) AS u,
        a.y0 - b.y0 + a.slope * (finish - a.x0) - b.slope * (finish - b.x0) AS v
    FROM near
    JOIN edges a ON a.layer = layer_a AND a.feature_id = id_a
    JOIN edges b ON b.layer = layer_b AND b.feature_id = id_b
)
SELECT layer_a, id_a, layer_b, id_b,
    -sum(sides * greatest(finish - start, 0) * if(u * v >= 0, abs(u + v), (u * u + v * v) / abs(u - v))) / 4 AS sqm
FROM gaps
GROUP BY ALL
