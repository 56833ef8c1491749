-- The total fertility rate by version, year and race.
-- uses: current_rates, race_names
SELECT rate_version, yr, race_ethn, coalesce(race_name, 'None') AS race_label, sum(rate) AS fertility_rate
FROM current_rates
LEFT JOIN race_names USING (race_ethn)
WHERE rate_type = 'BIRTH'
GROUP BY ALL
