WITH placed AS (
    SELECT census_block_geoid[:12] AS geoid, sum(households_total) AS households FROM building_rows GROUP BY ALL
)
SELECT geoid AS bg_geoid, households_total AS original_acs_hh, coalesce(households, 0) AS apportioned_hh_sum,
    original_acs_hh - apportioned_hh_sum AS households_lost
FROM clean_survey
LEFT JOIN placed USING (geoid)
WHERE abs(households_lost) > 0.01
