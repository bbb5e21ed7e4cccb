WITH incomes AS (
    SELECT grid_id, b.households_total AS homes, b.expected_median_income AS income,
        if(income > 0 AND homes > 0, homes, 0) AS reported
    FROM study_area_hexes
    LEFT JOIN hex_matches USING (grid_id)
    LEFT JOIN building_rows b USING (layer, original_id)
), ranked AS (
    SELECT *, sum(reported) OVER (PARTITION BY grid_id ORDER BY income) AS up_to_here,
        sum(reported) OVER (PARTITION BY grid_id) AS in_all
    FROM incomes
)
SELECT grid_id, coalesce(sum(homes), 0) AS households_total, sum(reported) / nullif(sum(homes), 0) AS reported_share,
    min(income) FILTER (reported > 0 AND up_to_here >= (0.5 - 1e-9) * in_all) AS expected_median_income,
    sum(reported) AS households_with_income
FROM ranked
GROUP BY grid_id
