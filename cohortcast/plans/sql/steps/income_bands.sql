-- The income band of each age from 18 to 102.
SELECT age_cat, unnest(generate_series(age_cat[:2]::INT, if(age_cat[4:] = '99', 102, age_cat[4:]::INT))) AS age
FROM unnest(['18_24', '25_34', '35_44', '45_54', '55_59', '60_64', '65_74', '75_99']) AS bands(age_cat)
