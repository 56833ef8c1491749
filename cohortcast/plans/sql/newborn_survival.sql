-- First-year newborns with their deaths and survivors.
-- uses: births_by_mother_cohort, runnable, scenario_rate_extract
SELECT dem_id, region_id, race_ethn, sex, new_born,
       round_even(new_born * death_rate, 0)::BIGINT AS new_deaths, new_born - new_deaths AS new_born_survived
FROM (
    SELECT dem_id, region_id, start_yr AS yr, 0 AS age, race_ethn,
           unnest(['M', 'F']) AS sex, unnest([sum(births_m), sum(births_f)])::BIGINT AS new_born
    FROM births_by_mother_cohort
    JOIN runnable USING (dem_id)
    GROUP BY dem_id, region_id, start_yr, race_ethn
)
LEFT JOIN scenario_rate_extract USING (dem_id, yr, age, race_ethn, sex)
