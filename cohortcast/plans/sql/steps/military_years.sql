-- Military personnel and their pay by year.
-- uses: linked_runs AS economy_runs, stored_cells AS economy_cells, base_cells, econ_rate_extract, growth_rates
WITH families AS (
    SELECT base_population_id, region_id, age, race_ethn, sex, persons - not_mil AS on_duty
    FROM base_cells
    WHERE gq_type = 'HHP' AND mildep = 'Y'
),
personnel AS (
    SELECT run_id, econ_id, region_id, yr,
           coalesce(sum(persons), 0)::BIGINT AS mil_gc_pop, coalesce(sum(on_duty), 0)::BIGINT AS mil_hh_pop
    FROM economy_cells
    JOIN economy_runs USING (run_id)
    LEFT JOIN families USING (base_population_id, region_id, age, race_ethn, sex)
    WHERE gq_type = 'MIL'
    GROUP BY ALL
)
SELECT personnel.*, if(yr > 2014, aigrm * (yr - 2014), 0) AS multiplier,
       round_even(mil_gc_pop * annual_pay_gq, 0) AS in_quarters,
       round_even(mil_hh_pop * annual_pay_hp, 0) AS at_home,
       round_even((in_quarters + in_quarters * multiplier) + (at_home + at_home * multiplier), 0) AS military_income
FROM personnel
LEFT JOIN econ_rate_extract USING (econ_id, yr)
LEFT JOIN growth_rates USING (econ_id)
