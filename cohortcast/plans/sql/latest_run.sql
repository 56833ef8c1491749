-- The run with the greatest id.
SELECT * FROM model_runs WHERE run_id = (SELECT max(run_id) FROM model_runs)
