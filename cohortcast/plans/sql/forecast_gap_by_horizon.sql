-- The gap to the state's population by years since a run's first.
-- uses: stored_totals, state_population
SELECT horizon, count(*) AS pairs, avg(gap) AS mean_gap, avg(abs(gap)) AS mean_abs_gap, max(abs(gap)) AS max_abs_gap
FROM (
    SELECT horizon, (persons - amount) / amount AS gap
    FROM (SELECT *, yr - min(yr) OVER (PARTITION BY run_id, region_id) AS horizon FROM stored_totals)
    JOIN state_population USING (region_id, yr)
)
GROUP BY horizon
