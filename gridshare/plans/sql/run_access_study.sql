SELECT 'blocks_apportioned' AS table_name, count(*) AS row_count, sum(pop_total)::DOUBLE AS pop_total,
    sum(households_total) AS households_total, sum(jobs_total)::DOUBLE AS jobs_total
FROM apportion_to_blocks
UNION ALL
SELECT 'buildings_enriched', count(*), NULL, NULL, NULL FROM enrich_footprints
UNION ALL
SELECT 'buildings_apportioned', count(*), sum(pop_total), sum(households_total), sum(jobs_total) FROM building_rows
UNION ALL
SELECT 'hex_apportioned', count(*), sum(pop_total), sum(households_total), sum(jobs_total) FROM hex_rows
UNION ALL
SELECT 'transit_analysis', count(*), sum(pop_total), sum(households_total), sum(jobs_total) FROM access_rows
