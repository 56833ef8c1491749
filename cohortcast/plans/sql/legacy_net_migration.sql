-- The older model's first-year movers.
-- uses: legacy_first_year
SELECT dem_id, region_id, age, race_ethn, sex, mig_din, mig_dout, mig_fin, mig_fout, mig_out_net,
       mig_din + mig_fin AS mig_in_net
FROM legacy_first_year
WHERE mobile AND (din = 0 AND dout = 0 AND fin = 0 AND fout = 0) IS NOT TRUE
