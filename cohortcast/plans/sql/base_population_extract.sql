-- The base cells of every demographic scenario.
-- uses: base_cells
SELECT dem_id, region_id, age, race_ethn, sex, gq_type, mildep, persons, households
FROM dem_scenarios
JOIN base_cells USING (base_population_id)
