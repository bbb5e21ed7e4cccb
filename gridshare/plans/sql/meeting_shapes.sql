-- Pairs of shapes that share a point: their edges meet, or a ring of one starts inside the other.
SELECT layer_a, id_a, layer_b, id_b FROM meeting_edges
UNION SELECT layer_a, id_a, layer_b, id_b FROM covering_shapes WHERE kind = 'corner'
UNION SELECT layer_b, id_b, layer_a, id_a FROM covering_shapes WHERE kind = 'corner'
