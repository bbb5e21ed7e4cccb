SELECT a.objectid AS objectid_a, b.objectid AS objectid_b, sqm AS overlap_sqm,
    a.desc2020 IS NOT DISTINCT FROM b.desc2020 AS same_label
FROM common_areas
JOIN land_use a ON a.objectid::VARCHAR = id_a
JOIN land_use b ON b.objectid::VARCHAR = id_b
WHERE layer_a = 'land_use' AND layer_b = 'land_use' AND id_a::BIGINT < id_b::BIGINT AND sqm > 10
