-- The calibrated labor force by work band, sex and race.
-- uses: civilian_cells, work_bands, labor_rate_extract, econ_rate_extract
WITH banded AS (
    SELECT run_id, econ_id, region_id, yr, age_cat, sex, race_ethn, sum(civilians)::BIGINT AS persons
    FROM civilian_cells
    JOIN work_bands USING (age)
    WHERE age >= 15
    GROUP BY ALL
),
uncalibrated AS (
    SELECT banded.*, round_even(persons * lfpr, 0)::BIGINT AS labor_force,
           round_even(labor_force * ur2, 0)::BIGINT AS first_pass
    FROM banded
    LEFT JOIN labor_rate_extract USING (econ_id, yr, age_cat, sex, race_ethn)
),
first_rates AS (
    SELECT run_id, econ_id, region_id, yr, sum(first_pass) / nullif(sum(labor_force), 0) AS first_rate
    FROM uncalibrated
    GROUP BY ALL
)
SELECT uncalibrated.*, ur1 / nullif(first_rate, 0) AS adjustment,
       round_even(first_pass * adjustment, 0)::BIGINT AS unemployed, labor_force - unemployed AS work_force
FROM uncalibrated
JOIN first_rates USING (run_id, econ_id, region_id, yr)
LEFT JOIN econ_rate_extract USING (econ_id, yr)
