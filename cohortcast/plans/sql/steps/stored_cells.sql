-- The current cells of the stored runs.
SELECT run_id, region_id, yr, age, race_ethn, sex, gq_type, mildep, persons, households
FROM run_population
WHERE age IS NOT NULL AND race_ethn IS NOT NULL AND sex IS NOT NULL AND gq_type IS NOT NULL AND mildep IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_id, region_id, yr, age, race_ethn, sex, gq_type, mildep ORDER BY row_id DESC) = 1
