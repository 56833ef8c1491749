-- Each stored population under all its economic scenarios.
-- uses: swept_runs AS economy_runs, employment_years
WITH own AS (
    SELECT run_id, region_id, yr, personal_income AS own_income
    FROM employment_years
    JOIN model_runs USING (run_id, econ_id)
)
SELECT run_id, econ_id, region_id, yr, labor_force, jobs_total, personal_income, taxable_retail_sales,
       personal_income / nullif(own_income, 0) AS income_ratio
FROM employment_years
LEFT JOIN own USING (run_id, region_id, yr)
