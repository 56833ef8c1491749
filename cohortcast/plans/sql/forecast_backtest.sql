-- The errors of each stored run against the growth that was observed since its first year.
-- uses: stored_totals
WITH counts AS (
    SELECT region_id, yr, population
    FROM observed_population
    WHERE yr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY region_id, yr ORDER BY row_id DESC) = 1 AND population > 0
),
years AS (
    SELECT *, min(yr) OVER run AS launch_yr, arg_min(persons, yr) OVER run AS at_launch
    FROM stored_totals
    WINDOW run AS (PARTITION BY run_id, region_id)
),
compared AS (
    SELECT run_id, years.yr - launch_yr AS horizon, persons, at_launch,
           at_launch * (later.population / earlier.population) AS actual
    FROM years
    JOIN counts AS later USING (region_id, yr)
    JOIN counts AS earlier ON earlier.region_id = years.region_id AND earlier.yr = launch_yr
)
SELECT run_id, horizon, count(*) AS pairs, avg(persons / actual - 1) AS mean_error,
       avg(abs(persons / actual - 1)) AS mean_abs_error, avg(abs(at_launch / actual - 1)) AS no_change_error
FROM compared
WHERE horizon > 0 AND actual > 0
GROUP BY ALL
