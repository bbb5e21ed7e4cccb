SELECT geoid, geoid[:12] AS bg_geoid,
    (sum(pop_total) OVER siblings)::BIGINT AS bg_pop,
    count(*) OVER siblings AS block_count,
    if(bg_pop > 0, pop_total / bg_pop, 1 / block_count) AS block_weight
FROM clean_blocks
WINDOW siblings AS (PARTITION BY geoid[:12])
