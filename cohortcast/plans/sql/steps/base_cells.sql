-- The current base population rows.
SELECT base_population_id, region_id, age, r AS race_ethn, sex, gq_type, coalesce(mildep, 'N') AS mildep,
       persons, coalesce(households, 0) AS households, not_mil
FROM base_population AS edit
WHERE age IS NOT NULL AND r IS NOT NULL AND sex IS NOT NULL AND gq_type IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY base_population_id, region_id, age, r, sex, gq_type, coalesce(edit.mildep, 'N')
    ORDER BY row_id DESC) = 1
