WITH trips AS (
    SELECT * FROM load_travel_matrices
), pairs AS (
    SELECT DISTINCT scenario, from_id, to_id FROM trips
), one_way AS (
    SELECT * FROM pairs EXCEPT SELECT scenario, to_id, from_id FROM pairs
), selfless AS (
    SELECT scenario, from_id FROM pairs EXCEPT SELECT scenario, from_id FROM pairs WHERE from_id = to_id
)
SELECT scenario,
    (SELECT count(*) FROM trips WHERE scenario = s.scenario) AS row_count,
    (SELECT count(*) FROM pairs WHERE scenario = s.scenario) AS pair_count,
    (SELECT count(*) FROM trips ANTI JOIN hex_grid ON grid_id = from_id WHERE scenario = s.scenario)
        AS unknown_origin_rows,
    (SELECT count(*) FROM trips ANTI JOIN hex_grid ON grid_id = to_id WHERE scenario = s.scenario)
        AS unknown_destination_rows,
    (SELECT count(*) FROM trips WHERE scenario = s.scenario AND (travel_time BETWEEN 0 AND 30) IS NOT TRUE)
        AS bad_time_rows,
    (SELECT count(*) FROM one_way WHERE scenario = s.scenario) AS one_way_pairs,
    (SELECT count(*) FROM selfless WHERE scenario = s.scenario) AS origins_without_self,
    (SELECT count(*) FROM hex_grid WHERE grid_id NOT IN (SELECT from_id FROM pairs WHERE scenario = s.scenario))
        AS absent_origins
FROM scenario_names s
