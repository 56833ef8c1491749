-- The stored cells, and the projected cells of the new runs.
-- uses: stored_cells, old_and_new_runs, projected_cells
SELECT * FROM stored_cells
UNION ALL
SELECT run_id, region_id, yr, age, race_ethn, sex, gq_type, mildep, persons, households
FROM old_and_new_runs
JOIN projected_cells USING (dem_id)
WHERE is_new
