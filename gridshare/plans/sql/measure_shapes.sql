WITH areas AS (
    SELECT layer, feature_id, sum(adds * abs(signed_area)) AS area, count(*) AS ring_count FROM ring_areas GROUP BY ALL
), boxes AS (
    SELECT layer, feature_id, count(*) AS edge_count,
        min(x0) AS min_x, min(y0) AS min_y, max(x0) AS max_x, max(y0) AS max_y
    FROM layer_edges
    GROUP BY ALL
)
SELECT layer, feature_id,
    if(shape IS NULL, NULL, coalesce(area, 0)) AS area_sqm,
    if(shape IS NULL, NULL, coalesce(edge_count + ring_count, 0))::INTEGER AS vertex_count,
    min_x, min_y, max_x, max_y
FROM layer_shapes
LEFT JOIN areas USING (layer, feature_id)
LEFT JOIN boxes USING (layer, feature_id)
