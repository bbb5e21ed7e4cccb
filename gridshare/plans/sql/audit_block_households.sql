WITH spread AS (
    SELECT geoid[:12] AS bg_geoid, sum(households_total) AS apportioned_hh_sum FROM apportion_to_blocks GROUP BY ALL
)
SELECT geoid AS bg_geoid, households_total AS original_acs_hh, apportioned_hh_sum,
    original_acs_hh - apportioned_hh_sum AS households_lost,
    coalesce(abs(households_lost) > 0.01, false) AS flagged
FROM clean_survey
LEFT JOIN spread ON spread.bg_geoid = geoid
