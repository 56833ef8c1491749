-- Each age and sex as a share of the population, negative for men.
-- uses: stored_cells, stored_totals
SELECT run_id, region_id, yr, age, sex, coalesce(sum(cell.persons), 0)::BIGINT AS persons,
       coalesce(sum(cell.persons), 0) / nullif(whole.persons, 0) * if(sex = 'M', -1, 1) AS ratio
FROM stored_cells AS cell
JOIN stored_totals AS whole USING (run_id, region_id, yr)
WHERE sex IN ('F', 'M')
GROUP BY run_id, region_id, yr, age, sex, whole.persons
