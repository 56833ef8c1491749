-- Every cell after the older model's first year.
-- uses: legacy_cells
SELECT dem_id, region_id, age, race_ethn, sex, gq_type, mildep, persons FROM legacy_cells WHERE yr = start_yr
