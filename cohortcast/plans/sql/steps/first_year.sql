-- Each runnable scenario's base cells with their first year's rates, movers and deaths.
-- uses: runnable, base_cells, scenario_rate_extract
SELECT dem_id, start_yr, birth_rate_id, region_id, age, race_ethn, sex, gq_type, mildep, persons,
       din, dout, fin, fout, birth_rate, random_number,
       gq_type = 'HHP' AND mildep = 'N' AS mobile,
       if(mobile, coalesce(round_even(persons * dout, 0), 0), 0)::BIGINT AS mig_dout,
       if(mobile, coalesce(round_even(persons * fout, 0), 0), 0)::BIGINT AS mig_fout,
       if(mobile, coalesce(round_even(persons * din, 0), 0), 0)::BIGINT AS mig_din,
       if(mobile, coalesce(round_even(persons * fin, 0), 0), 0)::BIGINT AS mig_fin,
       coalesce(persons, 0) - mig_dout - mig_fout AS non_mig_pop,
       round_even(non_mig_pop * coalesce(death_rate, 1), 0)::BIGINT AS deaths
FROM (SELECT *, start_yr AS yr FROM runnable)
JOIN base_cells USING (base_population_id)
LEFT JOIN scenario_rate_extract USING (dem_id, yr, age, race_ethn, sex)
