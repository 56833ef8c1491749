-- All rates of each runnable scenario by year and cohort.
-- uses: scenario_years, current_migration, scenario_versions, current_rates, current_draws
WITH migration AS (
    SELECT dem_id, yr, age, race_ethn, sex, din, dout, fin, fout
    FROM scenario_years
    JOIN current_migration USING (migration_rate_id, yr)
),
vital AS (
    SELECT dem_id, yr, age, race_ethn, sex,
           max(rate) FILTER (rate_type = 'BIRTH') AS birth_rate,
           max(rate) FILTER (rate_type = 'DEATH') AS death_rate,
           max(rate) FILTER (rate_type = 'HOUSEHOLDER') AS householder_rate
    FROM scenario_versions
    JOIN current_rates USING (rate_type, rate_version)
    WHERE yr BETWEEN start_yr AND end_yr AND (rate_type != 'BIRTH' OR sex = 'F')
    GROUP BY ALL
)
SELECT *
FROM (SELECT * FROM migration FULL JOIN vital USING (dem_id, yr, age, race_ethn, sex))
LEFT JOIN current_draws USING (yr, age, race_ethn, sex)
