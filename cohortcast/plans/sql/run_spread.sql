-- The range of the stored runs' populations.
-- uses: stored_totals
SELECT region_id, yr, count(*) AS run_count, min(persons) AS low, median(persons)::DOUBLE AS median,
       max(persons) AS high, first(run_id ORDER BY persons, run_id) AS low_run_id,
       first(run_id ORDER BY persons DESC, run_id) AS high_run_id
FROM stored_totals
GROUP BY ALL
