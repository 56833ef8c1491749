-- The selectable scenarios with their labels and runs.
SELECT 'demographic' AS kind, dem_id AS scenario_id, 'ID: ' || dem_id || ', Description: ' || desc_short AS label,
       count(run_id) AS run_count, max(run_id) AS latest_run_id
FROM dem_scenarios
LEFT JOIN model_runs USING (dem_id)
WHERE dem_id != 0
GROUP BY dem_id, desc_short
UNION ALL
SELECT 'economic', econ_id, econ_id::VARCHAR, count(run_id), max(run_id)
FROM econ_scenarios
LEFT JOIN model_runs USING (econ_id)
WHERE econ_id != 0
GROUP BY econ_id
