-- The ten fastest growing regions of each run.
-- uses: stored_totals
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY growth_ratio DESC, region_id)::INTEGER AS place,
       region_id, first_population, last_population, growth_ratio
FROM (
    SELECT run_id, region_id, early.persons AS first_population, late.persons AS last_population,
           late.persons / early.persons AS growth_ratio
    FROM stored_totals AS early
    JOIN stored_totals AS late USING (run_id, region_id)
    JOIN (SELECT run_id, min(yr) AS first_yr, max(yr) AS last_yr FROM stored_totals GROUP BY ALL) USING (run_id)
    WHERE early.yr = first_yr AND late.yr = last_yr AND first_yr < last_yr AND early.persons > 0
)
QUALIFY place <= 10
