SELECT blockgroupid, count(*) AS footprint_count,
    count(census_block_geoid) FILTER (census_block_geoid[:12] = blockgroupid) AS agreeing,
    count(census_block_geoid) FILTER (census_block_geoid[:12] IS DISTINCT FROM blockgroupid) AS disagreeing,
    count(*) - count(census_block_geoid) AS unplaced
FROM footprints
JOIN enrich_footprints USING (objectid)
GROUP BY blockgroupid
