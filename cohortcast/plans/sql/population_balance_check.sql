-- The balancing equation of the stored mobile population.
-- uses: stored_cells, stored_trend
WITH mobile AS (
    SELECT run_id, region_id, yr, coalesce(sum(persons), 0)::BIGINT AS closing
    FROM stored_cells
    WHERE gq_type = 'HHP' AND mildep = 'N'
    GROUP BY ALL
)
SELECT run_id, region_id, yr, opening, births, deaths, net_migration, closing,
       closing - (opening + births - deaths + net_migration) AS residual
FROM mobile
JOIN (SELECT run_id, region_id, yr + 1 AS yr, closing AS opening FROM mobile) USING (run_id, region_id, yr)
JOIN stored_trend USING (run_id, region_id, yr)
