-- The state's positive population figures.
-- uses: outside_figures
SELECT region_id, yr, amount
FROM outside_figures
WHERE publisher = 'state' AND measure_name = 'population' AND amount > 0
