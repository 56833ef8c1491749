-- Population and its components of change in each stored year with cells.
-- uses: stored_totals, stored_flows
SELECT run_id, region_id, yr, persons AS population,
       coalesce(sum(new_born), 0)::BIGINT AS births,
       coalesce(sum(deaths), 0)::BIGINT AS deaths,
       sum(coalesce(mig_din, 0) + coalesce(mig_fin, 0) - coalesce(mig_dout, 0) - coalesce(mig_fout, 0))::BIGINT
           AS net_migration
FROM stored_totals
LEFT JOIN stored_flows USING (run_id, region_id, yr)
GROUP BY ALL
