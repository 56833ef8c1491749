-- The state's figures beside each run's and another model's.
-- uses: stored_trend, outside_figures
SELECT run_id, region_id, yr, measure_name, state.amount AS state_amount,
       CASE measure_name WHEN 'population' THEN population WHEN 'births' THEN births WHEN 'deaths' THEN deaths
                         ELSE net_migration END AS run_amount,
       peer.amount AS peer_amount
FROM model_runs
JOIN (SELECT DISTINCT run_id, region_id FROM stored_trend) USING (run_id)
JOIN (SELECT * FROM outside_figures WHERE publisher = 'state') AS state USING (region_id)
LEFT JOIN stored_trend USING (run_id, region_id, yr)
LEFT JOIN (SELECT *, scenario_id AS dem_id FROM outside_figures WHERE publisher = 'peer_dem') AS peer
    USING (dem_id, region_id, yr, measure_name)
WHERE measure_name IN ('population', 'births', 'deaths', 'net_migration')
