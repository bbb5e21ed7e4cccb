SELECT row_number() OVER (ORDER BY round(pop_total * access_improvement, 4) DESC, grid_id)::INTEGER AS position,
    grid_id, pop_total, access_improvement, pop_total * access_improvement AS person_jobs
FROM access_rows
WHERE pop_total > 0 AND access_improvement > 0.001
QUALIFY position <= 100
