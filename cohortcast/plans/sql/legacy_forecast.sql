-- The older model's yearly population by residence type.
-- uses: legacy_first_year, scenario_years, legacy_cells
SELECT dem_id, region_id, yr, coalesce(sum(persons), 0)::BIGINT AS population,
       coalesce(sum(persons) FILTER (gq_type = 'HHP'), 0)::BIGINT AS hhp_persons,
       coalesce(sum(persons) FILTER (gq_type = 'INS'), 0)::BIGINT AS ins_persons,
       coalesce(sum(persons) FILTER (gq_type = 'OTH'), 0)::BIGINT AS oth_persons
FROM (SELECT DISTINCT dem_id, region_id FROM legacy_first_year)
JOIN scenario_years USING (dem_id)
LEFT JOIN legacy_cells USING (dem_id, region_id, yr)
GROUP BY ALL
