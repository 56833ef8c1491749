-- Each economic scenario's yearly assumptions and growth multipliers.
-- uses: scenario_econ_rates, growth_rates
SELECT yearly.*,
       if(yr > 2014, aigr * (yr - 2014), 0) AS income_multiplier,
       if(yr > 2014, aigrm * (yr - 2014), 0) AS military_multiplier
FROM (
    SELECT econ_id, yr,
           max(rate) FILTER (rate_type = 'ur1') AS ur1,
           max(rate) FILTER (rate_type = 'wtlh_lh') AS wtlh_lh,
           max(rate) FILTER (rate_type = 'wh_whlh') AS wh_whlh,
           max(rate) FILTER (rate_type = 'jlw') AS jlw,
           max(rate) FILTER (rate_type = 'trs_pct') AS trs_pct,
           max(rate) FILTER (rate_type = 'annual_pay_hp') AS annual_pay_hp,
           max(rate) FILTER (rate_type = 'annual_pay_gq') AS annual_pay_gq
    FROM scenario_econ_rates
    WHERE rate_type IN ('ur1', 'wtlh_lh', 'wh_whlh', 'jlw', 'trs_pct', 'annual_pay_hp', 'annual_pay_gq')
    GROUP BY ALL
) AS yearly
LEFT JOIN growth_rates USING (econ_id)
