-- Stored cells scaled to the state's total by largest remainder.
-- uses: stored_cells, state_population
WITH quotas AS (
    SELECT *, persons * target // sum(persons) OVER whole_year AS quota,
           persons * target % sum(persons) OVER whole_year AS remainder
    FROM stored_cells
    JOIN (SELECT region_id, yr, round_even(amount, 0)::HUGEINT AS target FROM state_population) USING (region_id, yr)
    WHERE persons > 0 AND target > 0
    WINDOW whole_year AS (PARTITION BY run_id, region_id, yr)
)
SELECT run_id, region_id, yr, age, race_ethn, sex, gq_type, mildep, persons,
       (quota + if(row_number() OVER by_claim <= target - sum(quota) OVER whole_year, 1, 0))::BIGINT AS controlled
FROM quotas
WINDOW whole_year AS (PARTITION BY run_id, region_id, yr),
       by_claim AS (whole_year ORDER BY remainder DESC, age, race_ethn, sex, gq_type, mildep)
