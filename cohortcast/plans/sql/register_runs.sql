-- The run log with a new run for each runnable scenario without results.
-- uses: runnable
SELECT run_id, dem_id, econ_id, false AS is_new FROM model_runs
UNION ALL
SELECT coalesce(greatest((SELECT max(run_id) FROM model_runs), (SELECT max(run_id) FROM run_population)), 0)
           + row_number() OVER (ORDER BY dem_id),
       dem_id, 0, true
FROM runnable
ANTI JOIN (SELECT dem_id FROM model_runs SEMI JOIN run_population USING (run_id)) USING (dem_id)
