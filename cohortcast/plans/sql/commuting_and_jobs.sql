-- Workers, commuters and jobs of each stored run.
-- uses: job_years
SELECT * EXCLUDE (econ_id, labor_force, unemployed) FROM job_years
