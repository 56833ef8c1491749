-- Each economic scenario's yearly growth of non-wage and military income.
-- uses: scenario_econ_rates
SELECT econ_id, max(rate) FILTER (rate_type = 'aigr') AS aigr, max(rate) FILTER (rate_type = 'aigrm') AS aigrm
FROM scenario_econ_rates
GROUP BY ALL
