-- Non-wage income by type and band.
-- uses: income_lines
SELECT * EXCLUDE (econ_id) FROM income_lines WHERE income_type IS NOT NULL
