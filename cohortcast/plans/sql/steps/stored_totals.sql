-- The totals of each stored run, region and year.
-- uses: stored_cells
SELECT run_id, region_id, yr, count(*) AS cells,
       coalesce(sum(persons), 0)::BIGINT AS persons, coalesce(sum(households), 0)::BIGINT AS households
FROM stored_cells
GROUP BY ALL
