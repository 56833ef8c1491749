-- The rates of the plain forecast.
-- uses: scenario_rate_extract, scenario_versions, current_rates
SELECT 'baseline' AS variant, *
FROM scenario_rate_extract
LEFT JOIN (
    SELECT dem_id, yr, age, race_ethn, sex, true AS fertile
    FROM scenario_versions
    JOIN current_rates USING (rate_type, rate_version)
    WHERE rate_type = 'BIRTH' AND sex = 'F'
) USING (dem_id, yr, age, race_ethn, sex)
