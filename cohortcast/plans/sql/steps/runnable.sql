-- The demographic scenarios that can be projected.
SELECT * FROM dem_scenarios WHERE 2011 <= start_yr AND start_yr <= end_yr AND end_yr <= 2050
