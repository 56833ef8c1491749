-- The eighteen measures of the employment model by year.
-- uses: job_years, listed_sectors, military_years, income_years, econ_rate_extract
WITH wages AS (
    SELECT run_id, econ_id, region_id, yr,
           sum(round_even(round_even(jobs_total * sector_share, 0) * annual_pay, 0))
               / nullif(sum(round_even(jobs_total * sector_share, 0)), 0) AS wage
    FROM job_years
    JOIN listed_sectors USING (econ_id, yr)
    GROUP BY ALL
),
parts AS (
    SELECT job_years.*, round_even(wage, 0) AS avg_wage,
           round_even(jobs_total * wage, 0) AS jobs_total_wages,
           round_even(jobs_local * wage, 0) AS jobs_local_wages,
           round_even(jobs_external * wage, 0) AS jobs_external_wages,
           round_even(work_force_outside * wage, 0) AS wf_outside_wages,
           if(mil_gc_pop IS NULL, 0, military_income) AS military_income,
           round_even(interest + other_income + public_assistance + retirement + supplemental_social_security
                      + social_security, 0) AS unearned_income,
           selfemp_income
    FROM job_years
    LEFT JOIN wages USING (run_id, econ_id, region_id, yr)
    LEFT JOIN military_years USING (run_id, econ_id, region_id, yr)
    LEFT JOIN income_years USING (run_id, econ_id, region_id, yr)
)
SELECT parts.*,
       round_even(jobs_local_wages + wf_outside_wages + unearned_income + selfemp_income + military_income, 0)
           AS personal_income,
       round_even(personal_income * trs_pct, 0) AS taxable_retail_sales
FROM parts
LEFT JOIN econ_rate_extract USING (econ_id, yr)
