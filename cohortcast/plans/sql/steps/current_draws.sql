-- The current stored draws.
SELECT yr, age, race AS race_ethn, sex, random_number
FROM random_numbers
WHERE yr IS NOT NULL AND age IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY yr, age, race, sex ORDER BY row_id DESC) = 1
