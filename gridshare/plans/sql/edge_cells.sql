-- Every edge once for each 50-metre cell of its bounding box.
SELECT *, unnest(range(floor(least(y0, y1) / 50)::BIGINT, floor(greatest(y0, y1) / 50)::BIGINT + 1)) AS band
FROM (
    SELECT *, unnest(range(floor(least(x0, x1) / 50)::BIGINT, floor(greatest(x0, x1) / 50)::BIGINT + 1)) AS lane
    FROM layer_edges
)
