-- Each rate version against the one before it.
-- uses: current_rates
WITH pairs AS (
    SELECT *, lag(rate_version) OVER (PARTITION BY rate_type ORDER BY rate_version) AS previous_version
    FROM (SELECT DISTINCT rate_type, rate_version FROM current_rates)
    QUALIFY previous_version IS NOT NULL
),
newer AS (SELECT * FROM pairs JOIN current_rates USING (rate_type, rate_version)),
older AS (
    SELECT *
    FROM pairs
    JOIN (SELECT * RENAME (rate_version AS previous_version) FROM current_rates) USING (rate_type, previous_version)
)
SELECT rate_type, rate_version, yr, previous_version,
       count(*) - count(older.row_id) AS added, count(*) - count(newer.row_id) AS removed,
       count(newer.row_id + older.row_id) FILTER (newer.rate IS DISTINCT FROM older.rate) AS changed,
       count(newer.row_id + older.row_id) FILTER (newer.rate IS NOT DISTINCT FROM older.rate) AS unchanged,
       max(abs(newer.rate - older.rate)) AS max_change
FROM newer
FULL JOIN older USING (rate_type, rate_version, previous_version, yr, age, race_ethn, sex)
GROUP BY ALL
