SELECT state || county || tract || block AS geoid,
    try_cast(p2_001n AS INTEGER) AS pop_total,
    try_cast(p2_005n AS INTEGER) AS pop_white_alone_total,
    coalesce(c000, 0) AS jobs_total,
    coalesce(ce03, 0) AS jobs_over_40k_total,
    coalesce(c000 - ce03, 0) AS jobs_under_40k_total
FROM census_blocks
LEFT JOIN workplace_jobs ON w_geocode::VARCHAR = state || county || tract || block
