-- Base cells with INS and OTH rebuilt from supplied ratios.
-- uses: legacy_first_year
SELECT dem_id, region_id, age, race_ethn, sex, gq_type, mildep, persons
FROM legacy_first_year
WHERE gq_type NOT IN ('INS', 'OTH')
UNION ALL
SELECT dem_id, region_id, age, race_ethn, sex, unnest(['INS', 'OTH']), 'N',
       unnest([coalesce(sum(round_even(persons * ins_ratio, 0)), 0),
               coalesce(sum(round_even(persons * oth_ratio, 0)), 0)])::BIGINT
FROM legacy_first_year
WHERE gq_type = 'HHP'
GROUP BY dem_id, region_id, age, race_ethn, sex
