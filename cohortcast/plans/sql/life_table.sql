-- Survivorship and life expectancy at each age.
-- uses: current_rates
WITH death_rates AS (SELECT * FROM current_rates WHERE rate_type = 'DEATH'),
chances AS (
    SELECT rate_version, yr, race_ethn, sex, age,
           if(age = 101 OR rate IS NULL, 1, least(greatest(rate, 0), 1)) AS death_chance
    FROM (
        SELECT rate_version, yr, race_ethn, sex, unnest(generate_series(0, 101))::INTEGER AS age
        FROM death_rates
        WHERE death_rates.age = 0 AND rate IS NOT NULL
    )
    LEFT JOIN death_rates USING (rate_version, yr, race_ethn, sex, age)
),
survivors AS (
    SELECT *, coalesce(product(1 - death_chance) OVER younger, 1) AS alive
    FROM chances
    WINDOW younger AS (
        PARTITION BY rate_version, yr, race_ethn, sex ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, sum(alive * (1 - death_chance / 2)) OVER older / nullif(alive, 0) AS life_expectancy
FROM survivors
WINDOW older AS (PARTITION BY rate_version, yr, race_ethn, sex ORDER BY age DESC)
