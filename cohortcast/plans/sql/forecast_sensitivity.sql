-- The final population under each variant.
-- uses: variant_cases AS cases, variant_rates AS case_rates, projected_cells
WITH totals AS (
    SELECT dem_id, region_id, variant, sum(persons)::BIGINT AS population, sum(households)::BIGINT AS households
    FROM projected_cells
    WHERE yr = end_yr
    GROUP BY ALL
)
SELECT totals.*, totals.population - baseline.population AS population_change
FROM totals
JOIN (SELECT * FROM totals WHERE variant = 'baseline') AS baseline USING (dem_id, region_id)
