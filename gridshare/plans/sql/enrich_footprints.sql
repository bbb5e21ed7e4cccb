WITH uses AS (
    SELECT id_a, first(desc2020 ORDER BY desc2020 DESC NULLS FIRST) AS landuse
    FROM point_matches
    JOIN land_use ON objectid::VARCHAR = id_b
    WHERE layer_a = 'footprints' AND layer_b = 'land_use'
    GROUP BY id_a
), homes AS (
    SELECT id_a, max(id_b) AS census_block_geoid
    FROM point_matches
    WHERE layer_a = 'footprints' AND layer_b = 'block_shapes'
    GROUP BY id_a
)
SELECT objectid, shape, area_sqm AS building_area_sqm, landuse, census_block_geoid
FROM footprints
JOIN measure_shapes ON layer = 'footprints' AND feature_id = objectid::VARCHAR
LEFT JOIN uses ON uses.id_a = feature_id
LEFT JOIN homes ON homes.id_a = feature_id
