-- First-year movers and stayers by cell.
-- uses: first_year
SELECT dem_id, region_id, age, race_ethn, sex, gq_type, mildep, mig_dout, mig_fout, mig_din, mig_fin, non_mig_pop
FROM first_year
