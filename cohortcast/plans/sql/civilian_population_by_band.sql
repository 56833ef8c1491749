-- Civilians by work band, sex and race.
-- uses: civilian_cells, work_bands
SELECT run_id, region_id, yr, coalesce(work_bands.age_cat, '') AS age_cat, sex, race_ethn,
       sum(civilians)::BIGINT AS persons, count(*) - count(civilians) AS skipped_cells
FROM civilian_cells
LEFT JOIN work_bands USING (age)
GROUP BY ALL
