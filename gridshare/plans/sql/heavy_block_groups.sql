SELECT blockgroupid, count(*) AS estimated_count, (SELECT count(blockgroupid) FROM footprints) AS tagged_total
FROM footprints
WHERE blockgroupid IS NOT NULL
GROUP BY blockgroupid
HAVING 100 * count(*) >= (SELECT count(blockgroupid) FROM footprints)
