-- The needed cohorts whose rate is absent or blank.
-- uses: scenario_years, current_migration, current_rates, current_draws
WITH by_input AS (
    SELECT dem_id, yr, unnest(['migration', 'death', 'householder', 'birth', 'random']) AS input_name,
           unnest([migration_rate_id, death_rate_id, householder_rate_id, birth_rate_id, 0]) AS version,
           unnest([range(0, 101), range(0, 101), range(15, 102), range(15, 50), range(15, 50)]) AS ages,
           unnest([['F', 'M'], ['F', 'M'], ['F', 'M'], ['F'], ['F']]) AS sexes
    FROM scenario_years
),
by_age AS (SELECT * EXCLUDE (ages), unnest(ages) AS age FROM by_input),
by_sex AS (SELECT *, unnest(sexes) AS sex FROM by_age),
wanted AS (SELECT *, unnest(['B', 'H', 'S', 'W', 'O']) AS race_ethn FROM by_sex),
supplied(input_name, version, yr, age, race_ethn, sex, is_blank) AS (
    SELECT 'migration', migration_rate_id, yr, age, race_ethn, sex, (din + dout + fin + fout) IS NULL
    FROM current_migration
    UNION ALL
    SELECT lower(rate_type), rate_version, yr, age, race_ethn, sex, rate IS NULL
    FROM current_rates
    WHERE rate_type IN ('BIRTH', 'DEATH', 'HOUSEHOLDER')
    UNION ALL
    SELECT 'random', 0, yr, age, race_ethn, sex, random_number IS NULL FROM current_draws
)
SELECT dem_id, yr, input_name, count(*) AS needed, count(*) - count(is_blank) AS absent,
       count(*) FILTER (is_blank) AS blank
FROM wanted
LEFT JOIN supplied USING (input_name, version, yr, age, race_ethn, sex)
GROUP BY ALL
