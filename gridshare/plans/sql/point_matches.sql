-- The blocks, land-use polygons and hexes (b) that cover the interior point of a footprint or block (a).
SELECT layer_a, id_a, layer_b, id_b FROM covering_shapes WHERE kind = 'interior' AND layer_b != 'footprints'
