-- Broad age groups, dependency ratio and median age.
-- uses: stored_cells
SELECT run_id, region_id, yr, sum(if(age <= 14, persons, 0))::BIGINT AS children,
       sum(if(age BETWEEN 15 AND 64, persons, 0))::BIGINT AS working_age,
       sum(if(age >= 65, persons, 0))::BIGINT AS seniors,
       (children + seniors) / nullif(working_age, 0) AS dependency_ratio,
       min(age) FILTER (2 * so_far >= everybody) AS median_age
FROM (
    SELECT *, sum(persons) OVER (PARTITION BY run_id, region_id, yr ORDER BY age) AS so_far,
           sum(persons) OVER (PARTITION BY run_id, region_id, yr) AS everybody
    FROM stored_cells
    WHERE persons > 0 AND age BETWEEN 0 AND 102
)
GROUP BY run_id, region_id, yr
