-- Workers, commuters and jobs by year.
-- uses: work_groups, econ_rate_extract
SELECT totals.*,
       round_even(work_force * wtlh_lh, 0)::BIGINT AS work_force_outside,
       work_force - work_force_outside AS work_force_local,
       round_even(work_force_local * jlw, 0)::BIGINT AS jobs_local,
       round_even(jobs_local * wh_whlh, 0)::BIGINT AS jobs_total,
       jobs_total - jobs_local AS jobs_external
FROM (
    SELECT run_id, econ_id, region_id, yr, sum(labor_force)::BIGINT AS labor_force,
           sum(unemployed)::BIGINT AS unemployed, sum(work_force)::BIGINT AS work_force
    FROM work_groups
    GROUP BY ALL
) AS totals
LEFT JOIN econ_rate_extract USING (econ_id, yr)
