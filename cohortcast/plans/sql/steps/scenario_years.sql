-- Each projected year of each runnable scenario.
-- uses: runnable
SELECT *, unnest(generate_series(start_yr, end_yr))::INTEGER AS yr FROM runnable
