-- First-year out-migration of every kind of cell, without defaults.
-- uses: first_year
SELECT dem_id, region_id, age, race_ethn, sex, gq_type, mildep, dout, fout,
       round_even(persons * dout, 0)::BIGINT AS mig_dout, round_even(persons * fout, 0)::BIGINT AS mig_fout,
       (persons - round_even(persons * dout, 0) - round_even(persons * fout, 0))::BIGINT AS non_mig_pop
FROM first_year
