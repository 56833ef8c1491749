-- Civilians in each of the eight income bands.
-- uses: income_bands, civilian_cells
SELECT run_id, region_id, yr, age_cat, sum(civilians)::BIGINT AS persons
FROM (
    SELECT run_id, region_id, yr, unnest((SELECT list(DISTINCT age_cat) FROM income_bands)) AS age_cat
    FROM (SELECT DISTINCT run_id, region_id, yr FROM civilian_cells)
)
LEFT JOIN (SELECT * FROM civilian_cells JOIN income_bands USING (age)) USING (run_id, region_id, yr, age_cat)
GROUP BY ALL
