WITH strays AS (
    SELECT feature_id::BIGINT AS objectid, x, y
    FROM interior_points
    ANTI JOIN point_matches ON layer_a = layer AND id_a = feature_id AND layer_b = 'block_shapes'
    WHERE layer = 'footprints' AND x IS NOT NULL
), distances AS (
    SELECT objectid, feature_id, x1 - x0 AS dx, y1 - y0 AS dy,
        if(dx = 0 AND dy = 0, 0, least(greatest(((x - x0) * dx + (y - y0) * dy) / (dx * dx + dy * dy), 0), 1)) AS t,
        sqrt((x0 - x + t * dx) ^ 2 + (y0 - y + t * dy) ^ 2) AS metres
    FROM strays
    JOIN layer_edges ON x BETWEEN least(x0, x1) - 1001 AND greatest(x0, x1) + 1001
        AND y BETWEEN least(y0, y1) - 1001 AND greatest(y0, y1) + 1001
    WHERE layer = 'block_shapes'
), nearest AS (
    SELECT objectid, feature_id, min(metres) OVER (PARTITION BY objectid) AS shortest
    FROM distances
    QUALIFY metres <= shortest + 1e-6 AND shortest <= 1000
)
SELECT objectid, max(feature_id) AS geoid, min(shortest) AS distance_m
FROM strays
LEFT JOIN nearest USING (objectid)
GROUP BY objectid
