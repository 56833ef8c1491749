-- Unemployment before and after calibration beside its target.
-- uses: work_groups, econ_rate_extract
SELECT *, coalesce(abs(final_rate - target_rate) <= 0.001::DOUBLE, false) AS on_target
FROM (
    SELECT run_id, region_id, yr, sum(first_pass) / nullif(sum(labor_force), 0) AS first_rate,
           sum(unemployed) / nullif(sum(labor_force), 0) AS final_rate, ur1 AS target_rate,
           count(*) - count(unemployed) AS open_groups
    FROM work_groups
    LEFT JOIN econ_rate_extract USING (econ_id, yr)
    GROUP BY ALL
)
