WITH edges AS (
    SELECT *, (min(y0) OVER part + max(y0) OVER part) / 2 AS middle
    FROM layer_edges
    WHERE layer IN ('footprints', 'block_shapes')
    WINDOW part AS (PARTITION BY layer, feature_id, polygon)
), starts AS (
    SELECT layer, feature_id, x0 AS first_x, y0 AS first_y FROM edges WHERE polygon = 1 AND ring = 1 AND step = 1
), lines AS (
    SELECT layer, feature_id, polygon, (max(y0) FILTER (y0 <= middle) + min(y0) FILTER (y0 > middle)) / 2 AS height
    FROM edges
    GROUP BY ALL
), crossings AS (
    SELECT layer, feature_id, polygon, height, x0 - first_x + (height - y0) * (x1 - x0) / (y1 - y0) AS west
    FROM edges
    JOIN lines USING (layer, feature_id, polygon)
    JOIN starts USING (layer, feature_id)
    WHERE (y0 > height) != (y1 > height)
), spans AS (
    SELECT *, lead(west) OVER along AS east
    FROM crossings
    WINDOW along AS (PARTITION BY layer, feature_id, polygon ORDER BY west)
    QUALIFY row_number() OVER along % 2 = 1
), widest AS (
    SELECT * FROM spans
    QUALIFY row_number() OVER (PARTITION BY layer, feature_id ORDER BY round(east - west, 10) DESC, polygon, west) = 1
)
SELECT layer, feature_id,
    if(area_sqm = 0, first_x, first_x + (west + east) / 2) AS x,
    if(area_sqm = 0, first_y, height) AS y
FROM measure_shapes
LEFT JOIN starts USING (layer, feature_id)
LEFT JOIN widest USING (layer, feature_id)
WHERE layer IN ('footprints', 'block_shapes')
