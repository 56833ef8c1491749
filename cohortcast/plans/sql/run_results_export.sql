-- The control totals of the five published tables.
-- uses: stored_cells, stored_flows
SELECT table_name, run_id, yr, count(*) AS row_count, coalesce(sum(amount), 0)::BIGINT AS total
FROM (
    SELECT 'population' AS table_name, run_id, yr, persons AS amount FROM stored_cells
    UNION ALL SELECT 'mig_out', run_id, yr, coalesce(mig_dout, 0) + coalesce(mig_fout, 0) FROM stored_flows
    UNION ALL SELECT 'mig_in', run_id, yr, coalesce(mig_din, 0) + coalesce(mig_fin, 0) FROM stored_flows
    UNION ALL SELECT 'dead_pop', run_id, yr, deaths FROM stored_flows
    UNION ALL SELECT 'new_born', run_id, yr, new_born FROM stored_flows WHERE age = 0
)
GROUP BY ALL
