-- The current figures of other publishers.
SELECT publisher, CASE publisher WHEN 'peer_dem' THEN dem_id WHEN 'peer_econ' THEN econ_id ELSE 0 END AS scenario_id,
       region_id, yr, measure_name, amount
FROM outside_forecasts
WHERE scenario_id IS NOT NULL AND yr IS NOT NULL AND measure_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY publisher, scenario_id, region_id, yr, measure_name ORDER BY row_id DESC) = 1
