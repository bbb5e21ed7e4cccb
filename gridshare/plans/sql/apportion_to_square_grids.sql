WITH placed AS (
    SELECT x, y, pop_total, households_total, jobs_total, unnest([250, 1000, 4000]) AS cell_size
    FROM building_rows b
    JOIN interior_points p ON p.layer = b.layer AND feature_id = original_id
    WHERE x IS NOT NULL
)
SELECT cell_size, floor(x / cell_size)::BIGINT AS cell_x, floor(y / cell_size)::BIGINT AS cell_y,
    count(*) AS row_count, coalesce(sum(COLUMNS('_total$')), 0)
FROM placed
GROUP BY cell_size, cell_x, cell_y
