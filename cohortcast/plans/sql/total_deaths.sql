-- First-year deaths of each cohort's mobile stayers and newborns.
-- uses: first_year, newborn_survival
SELECT cohorts.*, coalesce(infants.new_deaths, 0) AS new_deaths,
       stayer_deaths + coalesce(infants.new_deaths, 0) AS deaths
FROM (
    SELECT dem_id, region_id, age, race_ethn, sex, sum(if(mobile, deaths, 0))::BIGINT AS stayer_deaths
    FROM first_year
    GROUP BY ALL
) AS cohorts
LEFT JOIN (SELECT *, 0 AS age FROM newborn_survival) AS infants USING (dem_id, region_id, age, race_ethn, sex)
