-- Each scenario's base cells, to be projected through 2050.
-- uses: plain_cases
SELECT * REPLACE (2050 AS end_yr) FROM plain_cases
