-- Each scenario's rates, with those of its last year repeated through 2050.
-- uses: plain_rates, runnable
SELECT rates.* REPLACE (unnest(generate_series(yr, if(yr = end_yr, 2050, yr)))::INTEGER AS yr)
FROM plain_rates AS rates
JOIN runnable USING (dem_id)
