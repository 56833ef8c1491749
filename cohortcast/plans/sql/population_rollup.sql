-- Persons and households with all subtotals.
-- uses: stored_cells
SELECT run_id, yr, grouping(region_id, race_ethn, gq_type)::INTEGER AS total_level, region_id, race_ethn, gq_type,
       coalesce(sum(persons), 0)::BIGINT AS persons, coalesce(sum(households), 0)::BIGINT AS households
FROM stored_cells
GROUP BY run_id, yr, CUBE (region_id, race_ethn, gq_type)
