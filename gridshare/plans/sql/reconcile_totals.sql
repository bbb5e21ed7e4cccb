WITH census AS (
    SELECT * FROM clean_blocks WHERE geoid[:5] IN ('27003', '27019', '27037', '27053', '27123', '27139', '27163')
), totals AS (
    SELECT sum(pop_total) AS pop_hex_total, (SELECT sum(pop_total) FROM census)::BIGINT AS pop_census_total,
        sum(jobs_total) AS jobs_hex_total, (SELECT sum(jobs_total) FROM census)::BIGINT AS jobs_census_total
    FROM hex_rows
    HAVING count(*) > 0
)
SELECT pop_hex_total, pop_census_total, pop_hex_total - pop_census_total AS pop_delta,
    round(100 * pop_delta / nullif(pop_census_total, 0), 5) AS pop_error_pct,
    jobs_hex_total, jobs_census_total, jobs_hex_total - jobs_census_total AS job_delta,
    round(100 * job_delta / nullif(jobs_census_total, 0), 5) AS job_error_pct
FROM totals
