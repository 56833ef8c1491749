-- The latest run's employment measures as series.
-- uses: employment_forecast
SELECT run_id, region_id, yr, measure_name, amount
FROM (SELECT run_id, region_id, yr, COLUMNS(* EXCLUDE (run_id, region_id, yr))::DOUBLE FROM employment_forecast)
UNPIVOT INCLUDE NULLS (amount FOR measure_name IN (COLUMNS(* EXCLUDE (run_id, region_id, yr))))
WHERE run_id = (SELECT max(run_id) FROM model_runs)
