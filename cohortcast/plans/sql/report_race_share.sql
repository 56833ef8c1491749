-- Each race's share of the population.
-- uses: stored_cells, stored_totals
SELECT run_id, region_id, yr, race_ethn, coalesce(sum(cell.persons), 0)::BIGINT AS persons,
       coalesce(sum(cell.persons), 0) / nullif(whole.persons, 0) AS ratio,
       round_even(ratio * 100, 0) / 100 AS ratio_rounded
FROM stored_cells AS cell
JOIN stored_totals AS whole USING (run_id, region_id, yr)
GROUP BY run_id, region_id, yr, race_ethn, whole.persons
