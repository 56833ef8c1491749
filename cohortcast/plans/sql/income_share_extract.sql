-- Each economic scenario's current income shares.
SELECT econ_id, yr, age_cat, income_type, income, income_share
FROM econ_scenarios
JOIN income_shares ON income_id = inc1_id
WHERE yr IS NOT NULL AND age_cat IS NOT NULL AND income_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY econ_id, yr, age_cat, income_type ORDER BY row_id DESC) = 1
