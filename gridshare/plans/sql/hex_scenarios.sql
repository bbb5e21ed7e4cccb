-- Every hex of the study area in every scenario.
SELECT grid_id, unnest(['car', 'transit', 'upgrade']) AS scenario FROM study_area_hexes
