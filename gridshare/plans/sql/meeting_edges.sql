-- Pairs of edges that share a point. They are crossing if that point is an end of neither.
SELECT a.layer AS layer_a, a.feature_id AS id_a, b.layer AS layer_b, b.feature_id AS id_b,
    sign((a.x1 - a.x0) * (b.y0 - a.y0) - (a.y1 - a.y0) * (b.x0 - a.x0))
        * sign((a.x1 - a.x0) * (b.y1 - a.y0) - (a.y1 - a.y0) * (b.x1 - a.x0)) AS sides_of_a,
    sign((b.x1 - b.x0) * (a.y0 - b.y0) - (b.y1 - b.y0) * (a.x0 - b.x0))
        * sign((b.x1 - b.x0) * (a.y1 - b.y0) - (b.y1 - b.y0) * (a.x1 - b.x0)) AS sides_of_b,
    sides_of_a < 0 AND sides_of_b < 0 AS crossing
FROM edge_cells a
JOIN edge_cells b USING (lane, band)
WHERE sides_of_a <= 0 AND sides_of_b <= 0
    AND least(a.x0, a.x1) <= greatest(b.x0, b.x1) AND least(b.x0, b.x1) <= greatest(a.x0, a.x1)
    AND least(a.y0, a.y1) <= greatest(b.y0, b.y1) AND least(b.y0, b.y1) <= greatest(a.y0, a.y1)
