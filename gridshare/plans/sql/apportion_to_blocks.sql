SELECT b.*, median_income,
    coalesce(block_weight * income_total, 0) AS income_total,
    coalesce(block_weight * COLUMNS(s.* EXCLUDE (geoid, pop_total, median_income, income_total)), 0)
FROM clean_blocks b
JOIN block_weights w ON w.geoid = b.geoid
LEFT JOIN clean_survey s ON s.geoid = w.bg_geoid
