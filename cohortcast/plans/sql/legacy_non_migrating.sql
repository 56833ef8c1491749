-- The older model's first-year stayers.
-- uses: legacy_first_year
SELECT dem_id, region_id, age, race_ethn, sex, gq_type, mildep, persons, mig_out_net, non_mig_pop
FROM legacy_first_year
WHERE non_mig_pop IS DISTINCT FROM 0
