-- The employment model's measures for each stored run.
-- uses: employment_years
SELECT * EXCLUDE (econ_id) FROM employment_years
