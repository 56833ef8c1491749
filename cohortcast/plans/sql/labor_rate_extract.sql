-- Each economic scenario's participation and unemployment rates.
-- uses: scenario_econ_rates
SELECT econ_id, yr, age_cat, sex, race_ethn,
       max(rate) FILTER (rate_type = 'lfpr') AS lfpr, max(rate) FILTER (rate_type = 'ur2') AS ur2
FROM scenario_econ_rates
WHERE rate_type IN ('lfpr', 'ur2')
GROUP BY ALL
