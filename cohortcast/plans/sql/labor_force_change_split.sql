-- The population and participation effects on each year's labor force.
-- uses: work_groups, labor_rate_extract
WITH usable AS (
    SELECT run_id, region_id, yr, age_cat, sex, race_ethn, persons, lfpr
    FROM work_groups
    JOIN labor_rate_extract USING (econ_id, yr, age_cat, sex, race_ethn)
    WHERE persons IS NOT NULL AND lfpr IS NOT NULL
)
SELECT run_id, region_id, later.yr, count(*) AS group_count,
       sum((later.persons - earlier.persons) * earlier.lfpr) AS population_effect,
       sum(later.persons * (later.lfpr - earlier.lfpr)) AS participation_effect
FROM usable AS later
JOIN usable AS earlier USING (run_id, region_id, age_cat, sex, race_ethn)
WHERE later.yr = earlier.yr + 1
GROUP BY ALL
