-- Death and out-migration rates over the mobile cells of the year before.
-- uses: stored_flows, stored_cells
SELECT *, deaths / nullif(exposure, 0) AS death_rate, leavers / nullif(exposure, 0) AS leaving_rate
FROM (
    SELECT run_id, region_id, yr, count(*) AS cohorts, coalesce(sum(persons), 0)::BIGINT AS exposure,
           coalesce(sum(deaths), 0)::BIGINT AS deaths,
           sum(coalesce(mig_dout, 0) + coalesce(mig_fout, 0))::BIGINT AS leavers
    FROM stored_flows
    JOIN (SELECT * REPLACE (yr + 1 AS yr) FROM stored_cells WHERE gq_type = 'HHP' AND mildep = 'N')
        USING (run_id, region_id, yr, age, race_ethn, sex)
    GROUP BY ALL
)
