-- The seven kinds of non-wage income by year.
-- uses: income_lines
SELECT run_id, econ_id, region_id, yr,
       sum(amount ORDER BY age_cat) FILTER (income_type = 'intp') AS interest,
       sum(amount ORDER BY age_cat) FILTER (income_type = 'oip') AS other_income,
       sum(amount ORDER BY age_cat) FILTER (income_type = 'pap') AS public_assistance,
       sum(amount ORDER BY age_cat) FILTER (income_type = 'retp') AS retirement,
       sum(amount ORDER BY age_cat) FILTER (income_type = 'ssip') AS supplemental_social_security,
       sum(amount ORDER BY age_cat) FILTER (income_type = 'ssp') AS social_security,
       sum(amount ORDER BY age_cat) FILTER (income_type = 'semp') AS selfemp_income
FROM income_lines
GROUP BY ALL
