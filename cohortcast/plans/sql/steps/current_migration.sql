-- The current migration rates.
SELECT migration_rate_id, yr, age, race AS race_ethn, sex, row_id, din, dout, fin, fout
FROM migration_rates
WHERE yr IS NOT NULL AND age IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY migration_rate_id, yr, age, race, sex ORDER BY row_id DESC) = 1
