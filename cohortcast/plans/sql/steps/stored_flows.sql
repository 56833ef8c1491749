-- The current flows of the stored runs.
SELECT *
FROM run_flows
WHERE age IS NOT NULL AND race_ethn IS NOT NULL AND sex IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, region_id, yr, age, race_ethn, sex ORDER BY row_id DESC) = 1
