WITH gaps AS (
    SELECT grid_id, modal_gap, count(*) OVER () AS n, avg(modal_gap) OVER () AS m, stddev_pop(modal_gap) OVER () AS s
    FROM access_rows
    WHERE modal_gap IS NOT NULL
), around AS (
    SELECT id_a AS grid_id, count(*) AS k, sum(modal_gap) AS total
    FROM meeting_shapes
    JOIN gaps ON gaps.grid_id = id_b
    WHERE layer_a = 'hex_grid' AND layer_b = 'hex_grid'
    GROUP BY id_a
)
SELECT grid_id, k::INTEGER AS neighbour_count,
    (total - k * m) / nullif(s * sqrt(k * (n - k) / nullif(n - 1, 0)), 0) AS z_score,
    CASE WHEN z_score > 1.96 THEN 'hot' WHEN z_score < -1.96 THEN 'cold' ELSE 'neither' END AS spot
FROM gaps
JOIN around USING (grid_id)
