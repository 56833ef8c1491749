-- The ratio of INS and OTH residents to their cohort's household residents.
-- uses: base_cells
SELECT base_population_id, region_id, age, race_ethn, sex, gq_type, mildep, coalesce(residents, 0) AS hhp_persons,
       if(gq_type IN ('INS', 'OTH') AND hhp_persons != 0, coalesce(persons, 0) / hhp_persons, 0) AS ratio
FROM base_cells
LEFT JOIN (
    SELECT base_population_id, region_id, age, race_ethn, sex, sum(persons)::BIGINT AS residents
    FROM base_cells
    WHERE gq_type = 'HHP'
    GROUP BY ALL
) USING (base_population_id, region_id, age, race_ethn, sex)
