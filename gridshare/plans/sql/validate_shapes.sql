WITH crossed AS (
    SELECT DISTINCT layer_a AS layer, id_a AS feature_id, crossing
    FROM meeting_edges
    WHERE crossing AND layer_a = layer_b AND id_a = id_b
)
SELECT layer, feature_id,
    CASE
        WHEN vertex_count IS NULL THEN 'missing'
        WHEN vertex_count = 0 THEN 'empty'
        WHEN crossing THEN 'self_crossing'
        WHEN area_sqm < 0.000001 THEN 'zero_area'
    END AS fault
FROM measure_shapes
LEFT JOIN crossed USING (layer, feature_id)
WHERE fault IS NOT NULL
