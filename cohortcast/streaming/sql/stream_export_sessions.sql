-- Each run's deliveries, cut at pauses of more than 30 minutes.
WITH instants AS (
    SELECT run_id, loaded_at, count(DISTINCT row_id) AS row_count, max(yr) AS last_yr,
           loaded_at > lag(loaded_at) OVER (PARTITION BY run_id ORDER BY loaded_at) + INTERVAL 30 MINUTE AS resumes
    FROM run_population
    GROUP BY run_id, loaded_at
)
SELECT run_id, min(loaded_at) AS first_at, max(loaded_at) AS last_at, sum(row_count)::BIGINT AS row_count,
       max(last_yr) AS last_yr
FROM (SELECT *, sum(if(resumes, 1, 0)) OVER (PARTITION BY run_id ORDER BY loaded_at) AS session FROM instants)
GROUP BY run_id, session
