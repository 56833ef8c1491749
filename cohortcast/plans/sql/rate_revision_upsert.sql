-- The winning edit of each rate.
-- uses: current_rates
SELECT rate_type, rate_version, yr, age, race_ethn, sex, rate, row_id, loaded_at FROM current_rates
