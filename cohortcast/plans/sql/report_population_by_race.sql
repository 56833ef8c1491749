-- Yearly population in one column per race.
-- uses: stored_cells
SELECT run_id, region_id, yr,
       coalesce(sum(persons) FILTER (race_ethn = 'B'), 0)::BIGINT AS black_nh,
       coalesce(sum(persons) FILTER (race_ethn = 'H'), 0)::BIGINT AS hispanic,
       coalesce(sum(persons) FILTER (race_ethn = 'S'), 0)::BIGINT AS asian_nh,
       coalesce(sum(persons) FILTER (race_ethn = 'W'), 0)::BIGINT AS white_nh,
       coalesce(sum(persons) FILTER (race_ethn = 'O'), 0)::BIGINT AS other_nh
FROM stored_cells
WHERE yr > 2010
GROUP BY ALL
