-- The latest run's demographic measures as series.
-- uses: report_population_trend, latest_run
SELECT run_id, region_id, yr, unnest(['Population', 'Births', 'Deaths', 'Net Migration']) AS measure_name,
       dem_id, econ_id, unnest([population, births, deaths, net_migration]) AS amount
FROM report_population_trend
JOIN latest_run USING (run_id)
