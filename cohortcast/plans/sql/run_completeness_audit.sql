-- The run log set against the stored cells.
-- uses: stored_totals, runnable
WITH sized AS (SELECT *, max(cells) OVER (PARTITION BY run_id, region_id) AS fullest FROM stored_totals),
stored AS (
    SELECT run_id, count(DISTINCT region_id) AS region_count, sum(cells)::BIGINT AS cell_count,
           count(*) FILTER (cells < 0.95 * fullest) AS short_count
    FROM sized
    GROUP BY run_id
),
gaps AS (
    SELECT run_id, count(region_id) - count(cells) AS missing_years
    FROM model_runs
    JOIN (SELECT dem_id, unnest(generate_series(start_yr - 1, end_yr)) AS yr FROM runnable) USING (dem_id)
    LEFT JOIN (SELECT DISTINCT run_id, region_id FROM stored_totals) USING (run_id)
    LEFT JOIN stored_totals USING (run_id, region_id, yr)
    GROUP BY run_id
)
SELECT run_id, coalesce(region_count, 0) AS regions, coalesce(row_count, 0) - coalesce(cell_count, 0) AS extra_rows,
       coalesce(short_count, 0) AS short_years, missing_years,
       CASE WHEN started_at IS NULL THEN 'unregistered' WHEN regions = 0 THEN 'empty'
            WHEN missing_years IS NULL THEN 'no_scenario' WHEN short_years + missing_years > 0 THEN 'incomplete'
            ELSE 'complete' END AS status
FROM (FROM model_runs FULL JOIN (SELECT run_id, count(*) AS row_count FROM run_population GROUP BY ALL) USING (run_id))
LEFT JOIN stored USING (run_id)
LEFT JOIN gaps USING (run_id)
