SELECT make_timestamp(epoch_us(edited_at))::DATE AS edit_day, blockgroupid[:5] AS county, count(*) AS edit_count,
    count(*) FILTER (op = 'insert') AS inserts,
    count(*) FILTER (op = 'update') AS updates,
    count(*) FILTER (op = 'delete') AS deletes,
    count(*) FILTER (epoch_us(received_at) - epoch_us(edited_at) > 86400000000) AS late_edits
FROM (SELECT DISTINCT * FROM footprint_edits)
GROUP BY ALL
