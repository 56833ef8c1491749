-- Every rule that a demographic rate row breaks.
-- uses: current_migration, current_rates
WITH checked AS (
    SELECT 'migration_rates' AS table_name, row_id, yr, age, race_ethn, sex, [din, dout, fin, fout] AS rates,
           dout + fout AS outflow
    FROM current_migration
    UNION ALL
    SELECT 'cohort_rates', row_id, yr, age, race_ethn, sex, [rate], NULL FROM current_rates
),
problems AS (
    SELECT table_name, row_id, unnest([
        if(race_ethn NOT IN ('B', 'H', 'S', 'W', 'O') OR sex NOT IN ('F', 'M'), 'bad_code', NULL),
        if(age < 0 OR age > 101, 'bad_age', NULL),
        if(yr < 2010 OR yr > 2050, 'bad_year', NULL),
        if(list_count(rates) < len(rates), 'null_rate', NULL),
        if(list_min(rates) < 0 OR list_max(rates) > 1, 'out_of_range', NULL),
        if(outflow > 1, 'outflow_above_one', NULL)]) AS problem
    FROM checked
)
SELECT * FROM problems WHERE problem IS NOT NULL
UNION
SELECT 'migration_rates', row_id, 'null_key'
FROM migration_rates
WHERE yr IS NULL OR age IS NULL OR race IS NULL OR sex IS NULL
UNION
SELECT 'cohort_rates', row_id, 'null_key'
FROM cohort_rates
WHERE yr IS NULL OR age IS NULL OR race_ethn IS NULL OR sex IS NULL
