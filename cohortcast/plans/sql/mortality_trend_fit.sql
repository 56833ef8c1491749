-- The log-linear trend of each cohort's death rate.
-- uses: current_rates
SELECT rate_version, age, race_ethn, sex, count(*) AS year_count, exp(regr_slope(ln(rate), yr)) AS yearly_factor,
       least(exp(avg(ln(rate)) + regr_slope(ln(rate), yr) * (2050 - avg(yr))), 1) AS rate_2050
FROM current_rates
WHERE rate_type = 'DEATH' AND rate > 0 AND yr BETWEEN 2011 AND 2050
GROUP BY ALL
HAVING count(*) >= 3
