-- Seven kinds of non-wage income for each stored run.
-- uses: income_years
SELECT * EXCLUDE (econ_id) FROM income_years
