WITH trips AS (
    SELECT p.*, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance_m
    FROM pair_times p
    JOIN hex_centres a ON a.grid_id = from_id
    JOIN hex_centres b ON b.grid_id = to_id
    WHERE from_id != to_id
), fitted AS (
    SELECT *,
        regr_intercept(minutes, distance_m) OVER matrix + regr_slope(minutes, distance_m) OVER matrix * distance_m
            AS expected_minutes
    FROM trips
    WINDOW matrix AS (PARTITION BY scenario)
)
SELECT *
FROM fitted
QUALIFY abs(minutes - expected_minutes)
    > greatest(3 * sqrt(avg((minutes - expected_minutes) ^ 2) OVER (PARTITION BY scenario)), 1)
