-- Yearly totals through 2050.
-- uses: cases_to_2050 AS cases, rates_to_2050 AS case_rates, projected_cells, runnable
SELECT dem_id, region_id, yr, sum(persons)::BIGINT AS population, sum(households)::BIGINT AS households,
       sum(if(age >= 65, persons, 0))::BIGINT AS seniors
FROM projected_cells
JOIN runnable USING (dem_id)
WHERE yr >= start_yr
GROUP BY ALL
