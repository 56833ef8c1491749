-- The verdict on each distinct base population row.
SELECT row_id, base_population_id, region_id,
       CASE WHEN age IS NULL OR r IS NULL OR sex IS NULL OR gq_type IS NULL THEN 'null_key'
            WHEN row_id < max(row_id) OVER same_key THEN 'superseded'
            WHEN r NOT IN ('B', 'H', 'S', 'W', 'O') OR sex NOT IN ('F', 'M') OR mildep NOT IN ('Y', 'N')
                 OR gq_type NOT IN ('HHP', 'COL', 'INS', 'MIL', 'OTH') THEN 'bad_code'
            WHEN age < 0 OR age > 101 THEN 'bad_age'
            WHEN persons IS NULL OR persons < 0 OR households < 0 OR households > persons
                 OR not_mil < 0 OR not_mil > persons THEN 'bad_count'
            ELSE 'ok' END AS status,
       copies
FROM (SELECT *, count(*) AS copies FROM base_population GROUP BY ALL)
WINDOW same_key AS (PARTITION BY base_population_id, region_id, age, r, sex, gq_type, coalesce(mildep, 'N'))
