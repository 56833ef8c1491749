-- The civilians in each household cell of a run.
-- uses: linked_runs AS economy_runs, stored_cells AS economy_cells, base_cells
SELECT run_id, econ_id, region_id, yr, age, race_ethn, sex,
       cells.persons - (base.persons - base.not_mil) AS civilians
FROM economy_cells AS cells
JOIN economy_runs USING (run_id)
LEFT JOIN base_cells AS base USING (base_population_id, region_id, age, race_ethn, sex, gq_type, mildep)
WHERE gq_type = 'HHP'
