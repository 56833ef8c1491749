-- Every rate of every version and year, with gaps filled and impossible values replaced.
-- uses: current_migration, current_rates
WITH usable AS (
    SELECT *
    FROM (
        SELECT 'cohort_rates' AS table_name, rate_type, rate_version, yr, age, race_ethn, sex, rate AS given_rate
        FROM current_rates
        UNION ALL
        SELECT 'migration_rates', unnest(['din', 'dout', 'fin', 'fout']), migration_rate_id, yr, age, race_ethn, sex,
               unnest([din, dout, fin, fout])
        FROM current_migration
    )
    WHERE race_ethn IN ('B', 'H', 'S', 'W', 'O') AND sex IN ('F', 'M')
      AND age BETWEEN 0 AND 101 AND yr BETWEEN 2010 AND 2050
),
years AS (
    SELECT table_name, rate_type, rate_version, unnest(range(min(yr), max(yr) + 1))::INTEGER AS yr
    FROM usable
    GROUP BY table_name, rate_type, rate_version
),
grid AS (
    SELECT *, if(given_rate BETWEEN 0 AND 1, {'yr': yr, 'rate': given_rate}, NULL) AS sound
    FROM (SELECT DISTINCT * EXCLUDE (yr, given_rate) FROM usable)
    JOIN years USING (table_name, rate_type, rate_version)
    LEFT JOIN usable USING (table_name, rate_type, rate_version, yr, age, race_ethn, sex)
),
framed AS (
    SELECT *, max(sound) OVER (cohort ORDER BY yr) AS low, min(sound) OVER (cohort ORDER BY yr DESC) AS high
    FROM grid
    WINDOW cohort AS (PARTITION BY table_name, rate_type, rate_version, age, race_ethn, sex)
)
SELECT table_name, rate_type, rate_version, yr, age, race_ethn, sex, given_rate,
       coalesce(low.rate + (high.rate - low.rate) * (yr - low.yr) / nullif(high.yr - low.yr, 0), low.rate, high.rate)
           AS rate,
       CASE WHEN sound IS NOT NULL THEN 'kept'
            WHEN low IS NOT NULL AND high IS NOT NULL THEN 'interpolated'
            WHEN low IS NOT NULL OR high IS NOT NULL THEN 'carried'
            ELSE 'unrepaired' END AS status
FROM framed
