-- Each economic scenario's sector shares and pay.
-- uses: scenario_econ_rates
SELECT econ_id, yr, sector, shares.rate AS sector_share, pay.rate AS annual_pay
FROM (SELECT * FROM scenario_econ_rates WHERE rate_type = 'sector_share') AS shares
FULL JOIN (SELECT * FROM scenario_econ_rates WHERE rate_type = 'annual_pay') AS pay USING (econ_id, yr, sector)
