-- First-year arrivals and surviving newborns by cohort.
-- uses: first_year, newborn_survival
SELECT dem_id, region_id, age, race_ethn, sex, coalesce(mig_din + mig_fin, 0) AS arrivals,
       coalesce(infants.new_born_survived, 0) AS new_born_survived,
       arrivals + coalesce(infants.new_born_survived, 0) AS new_pop
FROM (SELECT * FROM first_year WHERE mobile)
LEFT JOIN (SELECT *, 0 AS age FROM newborn_survival) AS infants USING (dem_id, region_id, age, race_ethn, sex)
