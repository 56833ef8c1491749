-- Ten passes of proportional fitting to band and region targets.
-- uses: stored_cells, work_bands, state_population
WITH RECURSIVE banded AS (
    SELECT run_id, yr, region_id, age_cat, amount AS region_target, sum(persons)::BIGINT AS persons
    FROM stored_cells
    JOIN work_bands USING (age)
    JOIN state_population USING (region_id, yr)
    WHERE persons > 0
    GROUP BY ALL
),
scales AS (
    SELECT run_id, yr, sum(region_target) / sum(persons) AS scale
    FROM (SELECT run_id, yr, region_id, region_target, sum(persons) AS persons FROM banded GROUP BY ALL)
    GROUP BY ALL
),
passes AS (
    SELECT banded.*, sum(persons) OVER (PARTITION BY run_id, yr, age_cat) * scale AS band_target,
           persons::DOUBLE AS fitted, 0 AS pass
    FROM banded
    JOIN scales USING (run_id, yr)
    UNION ALL
    SELECT * REPLACE (
        fitted * region_target / sum(fitted) OVER (PARTITION BY run_id, yr, region_id) AS fitted, pass + 1 AS pass)
    FROM (
        SELECT * REPLACE (fitted * band_target / sum(fitted) OVER (PARTITION BY run_id, yr, age_cat) AS fitted)
        FROM passes
        WHERE pass < 10
    )
)
SELECT run_id, yr, region_id, age_cat, persons, fitted FROM passes WHERE pass = 10
