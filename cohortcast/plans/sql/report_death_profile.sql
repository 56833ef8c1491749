-- Labelled death rates below age 100.
-- uses: current_rates, race_names
SELECT rate_version, yr, age, race_ethn, sex,
       coalesce(race_name || ' - ' || CASE sex WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' END, 'None') AS group_label,
       rate AS death_rate
FROM current_rates
LEFT JOIN race_names USING (race_ethn)
WHERE rate_type = 'DEATH' AND age < 100
