-- First-year survivors after ageing.
-- uses: first_year
SELECT dem_id, region_id, least(new_age, 101) AS age, race_ethn, sex, gq_type, mildep,
       sum(survivors)::BIGINT AS survivors
FROM (
    SELECT *, if(mobile, age + 1, age) AS new_age, non_mig_pop - if(mobile, deaths, 0) AS survivors FROM first_year
    UNION ALL
    SELECT *, 0, 0 FROM first_year WHERE mobile AND age = 0
)
GROUP BY ALL
