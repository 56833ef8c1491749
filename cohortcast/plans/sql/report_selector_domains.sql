-- The choices that the rate reports can offer.
-- uses: current_rates
SELECT report, selector, choice, count(*) AS row_count, min(yr) AS first_yr
FROM (
    SELECT if(rate_type = 'BIRTH', 'fertility', 'mortality') AS report, yr,
           unnest(['version', 'year', 'race']) AS selector,
           unnest([rate_version::VARCHAR, yr::VARCHAR, race_ethn]) AS choice
    FROM current_rates
    WHERE rate_type = 'BIRTH' OR (rate_type = 'DEATH' AND age < 100)
)
GROUP BY ALL
