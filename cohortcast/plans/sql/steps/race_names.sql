-- The name that reports show for each race code.
FROM (VALUES ('B', 'Black (NH)'), ('H', 'Hispanic'), ('S', 'Asian (NH)'), ('W', 'White (NH)'), ('O', 'Other (NH)'))
    AS names(race_ethn, race_name)
