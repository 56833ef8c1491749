-- What the plain forecast projects: each scenario's base cells, through its last year.
-- uses: runnable, base_cells
SELECT 'baseline' AS variant, dem_id, start_yr, end_yr, base_cells.*
FROM runnable
JOIN base_cells USING (base_population_id)
