-- The calibrated labor force of each stored run.
-- uses: work_groups
SELECT * EXCLUDE (econ_id) FROM work_groups
