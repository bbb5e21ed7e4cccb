-- Every footprint's stated block group and area.
SELECT objectid, blockgroupid, area_sqm
FROM footprints
JOIN measure_shapes ON layer = 'footprints' AND feature_id = objectid::VARCHAR
