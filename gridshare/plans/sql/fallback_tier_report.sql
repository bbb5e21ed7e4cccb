WITH tiers AS (
    SELECT DISTINCT census_block_geoid AS geoid, res_tier, job_tier FROM building_weights
), placed AS (
    SELECT geoid[:5] AS county, unnest(['residents', 'jobs']) AS measure,
        unnest([res_tier, job_tier]) AS found_tier, unnest([pop_total, jobs_total]) AS total
    FROM clean_blocks
    LEFT JOIN tiers USING (geoid)
)
SELECT county, measure, coalesce(found_tier, 4) AS tier, count(*) AS block_count,
    coalesce(sum(total), 0)::BIGINT AS amount
FROM placed
GROUP BY ALL
