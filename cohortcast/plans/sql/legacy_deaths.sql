-- The older model's first-year deaths and survivors.
-- uses: legacy_first_year
SELECT dem_id, region_id, age, race_ethn, sex, gq_type, mildep, non_mig_pop,
       round_even(non_mig_pop * death_rate, 0)::BIGINT AS deaths,
       if(mobile, non_mig_pop - deaths, non_mig_pop) AS survived
FROM legacy_first_year
WHERE non_mig_pop IS DISTINCT FROM 0
