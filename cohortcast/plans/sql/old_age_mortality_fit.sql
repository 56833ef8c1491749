-- The logistic rise of mortality from age 70.
-- uses: current_rates
SELECT rate_version, yr, race_ethn, sex, count(*) AS age_count, exp(regr_slope(log_odds, age)) AS odds_factor,
       1 / (1 + exp(-regr_intercept(log_odds, age) - 101 * regr_slope(log_odds, age))) AS rate_101
FROM (
    SELECT *, ln(rate / (1 - rate)) AS log_odds
    FROM current_rates
    WHERE rate_type = 'DEATH' AND age BETWEEN 70 AND 100 AND rate > 0 AND rate < 1
)
GROUP BY ALL
HAVING count(*) >= 10
