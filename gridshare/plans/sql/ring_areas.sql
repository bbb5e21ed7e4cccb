-- Each ring's signed area, and whether it adds to its shape or takes away.
SELECT layer, feature_id, polygon, ring, sum(swept) AS signed_area, if(ring = 1, 1, -1) AS adds
FROM layer_edges
GROUP BY ALL
