WITH counts AS (
    SELECT geoid, unnest(['pop_total', 'jobs_total']) AS measure, unnest([pop_total, jobs_total]) AS actual,
        unnest(['Residential', 'Job Site']) AS own_use, unnest([0.8, 0.2]) AS mixed_part
    FROM clean_blocks
), areas AS (
    SELECT geoid, measure, actual, coalesce(any_value(area_sqm), 0) AS outline,
        coalesce(sum(building_area_sqm * CASE category WHEN own_use THEN 1 WHEN 'Both' THEN mixed_part END), 0) AS own,
        coalesce(sum(building_area_sqm) FILTER (category != 'None'), 0) AS used,
        coalesce(sum(building_area_sqm), 0) AS built
    FROM counts
    LEFT JOIN building_weights ON census_block_geoid = geoid
    LEFT JOIN measure_shapes ON layer = 'block_shapes' AND feature_id = geoid
    WHERE actual IS NOT NULL
    GROUP BY ALL
), tiered AS (
    SELECT *, CASE WHEN sum(own) OVER zone > 0 THEN own WHEN sum(used) OVER zone > 0 THEN used ELSE built END AS by_use
    FROM areas
    WINDOW zone AS (PARTITION BY geoid[:12], measure)
), bases AS (
    SELECT *, unnest(['block_area', 'footprint_area', 'land_use']) AS method, unnest([outline, built, by_use]) AS basis
    FROM tiered
), errors AS (
    SELECT *, if(sum(basis) OVER zone > 0, sum(actual) OVER zone * basis / sum(basis) OVER zone, avg(actual) OVER zone)
        - actual AS miss
    FROM bases
    WINDOW zone AS (PARTITION BY geoid[:12], measure, method)
)
SELECT geoid[:5] AS county, measure, method, count(*) AS block_count, sqrt(avg(miss * miss)) AS rmse,
    avg(abs(miss)) AS mae
FROM errors
GROUP BY ALL
