-- Another model's employment and income beside each run's.
-- uses: employment_years, outside_figures
WITH own AS (
    FROM employment_years UNPIVOT INCLUDE NULLS (run_amount FOR measure_name IN (
        labor_force, unemployed, work_force, jobs_total, avg_wage, jobs_local_wages, wf_outside_wages, personal_income))
)
SELECT run_id, region_id, yr, measure_name, amount AS peer_amount, run_amount, run_amount / nullif(amount, 0) AS ratio
FROM (SELECT DISTINCT run_id, econ_id AS scenario_id, region_id, measure_name FROM own)
JOIN outside_figures USING (scenario_id, region_id, measure_name)
LEFT JOIN own USING (run_id, region_id, yr, measure_name)
WHERE publisher = 'peer_econ'
