WITH outlines AS (
    SELECT feature_id::BIGINT AS objectid, list_sort(list(DISTINCT [x0, y0])) AS corners
    FROM layer_edges
    WHERE layer = 'footprints'
    GROUP BY feature_id
)
SELECT objectid, min(objectid) OVER copies AS kept_objectid, count(*) OVER copies AS copy_count
FROM outlines
WINDOW copies AS (PARTITION BY corners)
QUALIFY objectid != kept_objectid
