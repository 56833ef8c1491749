-- First-year births by the mother's cohort.
-- uses: first_year, current_rates
SELECT dem_id, region_id, age, race_ethn, non_mig_pop,
       round_even(non_mig_pop * coalesce(birth_rate, 0), 0)::BIGINT AS births,
       trunc(0.51::DOUBLE * births + coalesce(random_number, 0))::BIGINT AS births_m,
       births - births_m AS births_f
FROM first_year
JOIN current_rates USING (age, race_ethn, sex)
WHERE mobile AND sex = 'F' AND rate_type = 'BIRTH' AND rate_version = birth_rate_id AND yr = start_yr
