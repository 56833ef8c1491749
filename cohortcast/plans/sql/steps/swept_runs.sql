-- Each linked run under every economic scenario ever run with its demographic scenario.
-- uses: linked_runs
SELECT DISTINCT own.run_id, dem_id, other.econ_id, own.base_population_id
FROM linked_runs AS own
JOIN linked_runs AS other USING (dem_id)
