-- Net reproduction, and the growth factor that it implies, by bisection.
-- uses: scenario_rate_extract
WITH RECURSIVE ages AS (
    SELECT dem_id, yr, race_ethn, age, least(greatest(coalesce(birth_rate, 0), 0), 1) AS birth,
           least(greatest(coalesce(death_rate, 1), 0), 1) AS death
    FROM (
        SELECT *, 'F' AS sex, unnest(generate_series(0, 100)) AS age
        FROM (SELECT DISTINCT dem_id, yr, race_ethn FROM scenario_rate_extract)
    )
    LEFT JOIN scenario_rate_extract USING (dem_id, yr, age, race_ethn, sex)
),
mothers AS (
    SELECT *, 0.49::DOUBLE * birth * coalesce(product(1 - death) OVER younger, 1) AS daughters
    FROM ages
    WINDOW younger AS (PARTITION BY dem_id, yr, race_ethn ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY daughters > 0
),
guesses AS (
    SELECT dem_id, yr, race_ethn, sum(daughters) AS net_reproduction, 0::DOUBLE AS log_growth, 512::DOUBLE AS stride
    FROM mothers
    GROUP BY dem_id, yr, race_ethn
    UNION ALL
    SELECT dem_id, yr, race_ethn, net_reproduction,
           log_growth + stride * sign(sum(exp(least(ln(daughters) - log_growth * (age + 1), 1))) - 1), stride / 2
    FROM guesses
    JOIN mothers USING (dem_id, yr, race_ethn)
    WHERE stride > 1e-15
    GROUP BY dem_id, yr, race_ethn, net_reproduction, log_growth, stride
)
SELECT dem_id, yr, race_ethn, net_reproduction, exp(log_growth) AS growth_factor FROM guesses WHERE stride <= 1e-15
