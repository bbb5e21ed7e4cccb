SELECT level, left(geoid, width) AS zone_id, count(*) AS block_count, sum(COLUMNS('_total$'))::BIGINT
FROM (
    SELECT *, unnest(['block_group', 'tract', 'county', 'state', 'all']) AS level, unnest([12, 11, 5, 2, 0]) AS width
    FROM clean_blocks
)
GROUP BY level, zone_id
