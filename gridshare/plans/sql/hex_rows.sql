-- The hex table without its row numbers, whose order is open.
WITH totals AS (
    SELECT grid_id, coalesce(sum(COLUMNS('_total$')), 0)
    FROM study_area_hexes
    LEFT JOIN hex_matches USING (grid_id)
    LEFT JOIN building_rows USING (layer, original_id)
    GROUP BY grid_id
), ratios AS (
    SELECT grid_id,
        1 - pop_white_alone_total / pop_total AS non_white_pct,
        hh_no_car_total / households_total AS hh_no_car_pct,
        income_total / pop_total AS per_capita_income,
        bachelors_plus_total / pop_25_plus_total AS bachelors_plus_pct,
        COLUMNS('(drove_alone|carpooled|took_transit|worked_from_home)_total') / workers_16_plus_total AS "\1_pct",
        COLUMNS('(jobs_.*_40k)_total') / jobs_total AS "\1_pct",
        jobs_total / households_total AS jobs_per_household
    FROM totals
), rates AS (
    SELECT grid_id, if(isfinite(COLUMNS(* EXCLUDE (grid_id))), COLUMNS(* EXCLUDE (grid_id)), 0) FROM ratios
)
SELECT * FROM study_area_hexes JOIN totals USING (grid_id) JOIN rates USING (grid_id)
