-- Stored runs' households recomputed from today's rates.
-- uses: stored_cells, current_rates
SELECT *, hhp_persons / nullif(households, 0) AS household_size
FROM (
    SELECT run_id, region_id, yr, coalesce(sum(round_even(persons * rate, 0)), 0)::BIGINT AS households,
           coalesce(sum(stored_cells.households), 0)::BIGINT AS stored_households,
           coalesce(sum(persons) FILTER (gq_type = 'HHP'), 0)::BIGINT AS hhp_persons
    FROM stored_cells
    JOIN model_runs USING (run_id)
    JOIN dem_scenarios USING (dem_id)
    LEFT JOIN (SELECT *, rate_version AS householder_rate_id FROM current_rates WHERE rate_type = 'HOUSEHOLDER')
        USING (householder_rate_id, yr, age, race_ethn, sex)
    GROUP BY ALL
)
