SELECT grid_id, res_percent, coalesce(sum(pop_total), 0) AS pop_total, coalesce(sum(jobs_total), 0) AS jobs_total
FROM (SELECT grid_id, unnest([50, 65, 80, 95]) AS res_percent FROM study_area_hexes)
LEFT JOIN hex_matches USING (grid_id)
LEFT JOIN mixed_use_buildings USING (layer, original_id, res_percent)
GROUP BY ALL
