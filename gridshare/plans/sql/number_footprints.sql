SELECT objectid, blockgroupid, row_number() OVER (ORDER BY blockgroupid NULLS LAST, objectid) AS feature_number
FROM footprints
