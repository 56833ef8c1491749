-- The base cells of the older model's scenarios with their first year's rates and movers.
-- uses: runnable, base_cells, legacy_rate_extract
SELECT * EXCLUDE (not_mil),
       gq_type = 'HHP' AND mildep = 'N' AS mobile,
       if(mobile, round_even(persons * din, 0), 0)::BIGINT AS mig_din,
       if(mobile, round_even(persons * dout, 0), 0)::BIGINT AS mig_dout,
       if(mobile, round_even(persons * fin, 0), 0)::BIGINT AS mig_fin,
       if(mobile, round_even(persons * fout, 0), 0)::BIGINT AS mig_fout,
       mig_dout + mig_fout AS mig_out_net,
       persons - mig_out_net AS non_mig_pop
FROM (SELECT dem_id, base_population_id, start_yr AS yr FROM runnable WHERE legacy_rate_id IS NOT NULL)
JOIN base_cells USING (base_population_id)
LEFT JOIN legacy_rate_extract USING (dem_id, yr, age, race_ethn, sex)
