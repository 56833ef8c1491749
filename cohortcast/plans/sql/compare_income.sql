-- Another model's unearned income beside each run's.
-- uses: income_years, outside_figures
WITH own AS (
    FROM income_years UNPIVOT INCLUDE NULLS (run_amount FOR measure_name IN (
        interest, other_income, public_assistance, retirement, supplemental_social_security, social_security))
)
SELECT run_id, region_id, yr, measure_name, amount AS peer_amount, run_amount, run_amount / nullif(amount, 0) AS ratio
FROM (SELECT DISTINCT run_id, econ_id AS scenario_id, region_id, measure_name FROM own)
JOIN outside_figures USING (scenario_id, region_id, measure_name)
LEFT JOIN own USING (run_id, region_id, yr, measure_name)
WHERE publisher = 'peer_econ'
