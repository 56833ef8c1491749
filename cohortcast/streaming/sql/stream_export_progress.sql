-- The distinct rows of each run by UTC hour.
SELECT run_id, to_timestamp(floor(epoch(loaded_at) / 3600) * 3600) AS hour_start,
       count(DISTINCT row_id) AS row_count, min(yr) AS first_yr, max(yr) AS last_yr
FROM run_population
GROUP BY ALL
