-- First-year arrivals that find no cell after ageing.
-- uses: first_year
SELECT dem_id, region_id, age, race_ethn, sex, mig_din + mig_fin AS arrivals
FROM first_year AS cell
WHERE mobile AND arrivals != 0 AND (age > 101 OR (age NOT IN (0, 101) AND NOT EXISTS (
    SELECT 1
    FROM first_year AS younger
    WHERE younger.mobile AND younger.age = cell.age - 1 AND younger.dem_id = cell.dem_id
      AND younger.region_id = cell.region_id AND younger.race_ethn = cell.race_ethn AND younger.sex = cell.sex
)))
