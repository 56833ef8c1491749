-- First-year deaths in a column per residence type and family status.
-- uses: first_year
SELECT dem_id, region_id, age, race_ethn, sex,
       max(deaths) FILTER (gq_type = 'HHP' AND mildep = 'N') AS deaths_hhp_non_mil,
       max(deaths) FILTER (gq_type = 'HHP' AND mildep = 'Y') AS hhp_y,
       max(deaths) FILTER (gq_type = 'COL' AND mildep = 'N') AS col_n,
       max(deaths) FILTER (gq_type = 'COL' AND mildep = 'Y') AS col_y,
       max(deaths) FILTER (gq_type = 'INS' AND mildep = 'N') AS ins_n,
       max(deaths) FILTER (gq_type = 'INS' AND mildep = 'Y') AS ins_y,
       max(deaths) FILTER (gq_type = 'MIL' AND mildep = 'N') AS mil_n,
       max(deaths) FILTER (gq_type = 'MIL' AND mildep = 'Y') AS mil_y,
       max(deaths) FILTER (gq_type = 'OTH' AND mildep = 'N') AS oth_n,
       max(deaths) FILTER (gq_type = 'OTH' AND mildep = 'Y') AS oth_y
FROM first_year
GROUP BY ALL
