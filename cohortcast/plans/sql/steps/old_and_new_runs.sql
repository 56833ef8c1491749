-- The linked runs, and a new run for each of their pairs of scenarios that can be projected.
-- uses: linked_runs, runnable
SELECT *, false AS is_new FROM linked_runs
UNION ALL
SELECT (SELECT max(run_id) FROM (SELECT run_id FROM model_runs UNION ALL SELECT run_id FROM run_population))
           + row_number() OVER (ORDER BY dem_id, econ_id),
       dem_id, econ_id, base_population_id, true
FROM (SELECT DISTINCT dem_id, econ_id, base_population_id FROM linked_runs SEMI JOIN runnable USING (dem_id))
