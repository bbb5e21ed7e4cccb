WITH ranked AS (
    SELECT *,
        (sum(pop_total) OVER (ORDER BY round(per_capita_income, 4), grid_id) - pop_total / 2) / sum(pop_total) OVER ()
            AS place
    FROM hex_access
    WHERE pop_total > 0 AND income_total > 0
)
SELECT floor(5 * place)::INTEGER + 1 AS fifth, count(*) AS hex_count, sum(pop_total) AS population,
    sum(income_total) / sum(pop_total) AS per_capita_income,
    sum(pop_total * COLUMNS('(.*)_jobs$')) / sum(pop_total) AS "\1_mean"
FROM ranked
GROUP BY fifth
