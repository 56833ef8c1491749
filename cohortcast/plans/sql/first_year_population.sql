-- Every cell after the first year.
-- uses: projected_cells, runnable
SELECT dem_id, region_id, age, race_ethn, sex, gq_type, mildep, persons, households
FROM projected_cells
JOIN runnable USING (dem_id)
WHERE yr = start_yr
