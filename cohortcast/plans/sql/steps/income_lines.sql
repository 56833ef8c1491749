-- Non-wage income by type and band.
-- uses: civilian_cells, income_bands, income_share_extract, growth_rates
WITH adults AS (
    SELECT run_id, econ_id, region_id, yr, age_cat, sum(civilians)::BIGINT AS persons
    FROM civilian_cells
    JOIN income_bands USING (age)
    GROUP BY ALL
)
SELECT run_id, econ_id, region_id, yr, age_cat, income_type, persons,
       if(yr > 2014, aigr * (yr - 2014), 0) AS multiplier,
       income * persons * income_share * (1 + multiplier) AS amount
FROM (SELECT DISTINCT run_id, econ_id, region_id, yr FROM civilian_cells)
LEFT JOIN income_share_extract USING (econ_id, yr)
LEFT JOIN adults USING (run_id, econ_id, region_id, yr, age_cat)
LEFT JOIN growth_rates USING (econ_id)
