-- The rates that were filled in or corrected after each run started.
-- uses: scenario_years, scenario_versions, rate_edits, runnable
WITH edits AS (
    SELECT dem_id, 'migration' AS rate_type, yr, age, race AS race_ethn, sex, row_id, loaded_at,
           [din, dout, fin, fout] AS rates
    FROM scenario_years
    JOIN migration_rates USING (migration_rate_id, yr)
    WHERE age IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL
    UNION ALL
    SELECT dem_id, rate_type, yr, age, race_ethn, sex, row_id, loaded_at, [rate]
    FROM scenario_versions
    JOIN rate_edits USING (rate_type, rate_version)
    WHERE yr BETWEEN start_yr AND end_yr
),
keys AS (
    SELECT run_id, arg_max(rates, row_id) AS today, arg_max(rates, row_id) FILTER (loaded_at <= started_at) AS at_start
    FROM model_runs
    JOIN edits USING (dem_id)
    GROUP BY run_id, rate_type, yr, age, race_ethn, sex
)
SELECT run_id, count(today) AS rate_keys, count(today) - count(at_start) AS added_keys,
       count(at_start) FILTER (at_start IS DISTINCT FROM today) AS changed_keys,
       added_keys + changed_keys > 0 AS stale
FROM model_runs
JOIN runnable USING (dem_id)
LEFT JOIN keys USING (run_id)
GROUP BY run_id
