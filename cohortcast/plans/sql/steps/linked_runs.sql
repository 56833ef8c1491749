-- The runs whose two scenarios exist.
SELECT run_id, dem_id, econ_id, base_population_id
FROM model_runs
JOIN dem_scenarios USING (dem_id)
JOIN econ_scenarios USING (econ_id)
