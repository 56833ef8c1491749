-- The projected cells of each linked run's scenario.
-- uses: linked_runs, projected_cells
SELECT run_id, region_id, yr, age, race_ethn, sex, gq_type, mildep, persons, households
FROM linked_runs
JOIN projected_cells USING (dem_id)
