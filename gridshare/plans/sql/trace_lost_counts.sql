WITH hits AS (
    SELECT layer, original_id, count(*) FILTER (in_study_area) AS k FROM hex_matches GROUP BY ALL
)
SELECT census_block_geoid[:5] AS county,
    CASE
        WHEN coalesce(len(shape), 0) = 0 THEN 'no_shape'
        WHEN k IS NULL THEN 'no_hex'
        WHEN k = 0 THEN 'outside_study_area'
        ELSE 'shared_edge'
    END AS reason,
    count(*) AS row_count,
    sum((coalesce(k, 0) - 1) * coalesce(pop_total, 0)) AS pop_change,
    sum((coalesce(k, 0) - 1) * coalesce(jobs_total, 0)) AS job_change
FROM building_rows
LEFT JOIN hits USING (layer, original_id)
WHERE k IS DISTINCT FROM 1
GROUP BY ALL
