-- Each run against the previous one of the same region and year.
-- uses: stored_totals, stored_cells
WITH pairs AS (
    SELECT run_id, region_id, yr, lag(run_id) OVER (PARTITION BY region_id, yr ORDER BY run_id) AS previous_run_id
    FROM stored_totals
    QUALIFY previous_run_id IS NOT NULL
),
cells AS (SELECT * REPLACE (coalesce(persons, 0) AS persons) FROM stored_cells),
newer AS (SELECT * FROM pairs JOIN cells USING (run_id, region_id, yr)),
older AS (
    SELECT *
    FROM pairs
    JOIN (SELECT * RENAME (run_id AS previous_run_id) FROM cells) USING (previous_run_id, region_id, yr)
)
SELECT run_id, region_id, yr, previous_run_id,
       count(*) - count(older.persons) AS cells_added, count(*) - count(newer.persons) AS cells_removed,
       count(*) FILTER (newer.persons != older.persons) AS cells_changed,
       sum(coalesce(newer.persons, 0) - coalesce(older.persons, 0))::BIGINT AS net_change,
       sum(abs(coalesce(newer.persons, 0) - coalesce(older.persons, 0)))::BIGINT AS abs_change
FROM newer
FULL JOIN older USING (run_id, region_id, yr, previous_run_id, age, race_ethn, sex, gq_type, mildep)
GROUP BY ALL
