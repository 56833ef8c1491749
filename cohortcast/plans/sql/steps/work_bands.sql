-- The work band of each age from 0 to 102.
SELECT age_cat, unnest(generate_series(age_cat[:2]::INT, if(age_cat[4:] = '99', 102, age_cat[4:]::INT))) AS age
FROM unnest(['00_04', '05_09', '10_14', '15_17', '18_19', '20_20', '21_21', '22_24', '25_29', '30_34', '35_39',
             '40_44', '45_49', '50_54', '55_59', '60_61', '62_64', '65_66', '67_69', '70_74', '75_79', '80_84',
             '85_99']) AS bands(age_cat)
