-- Each scenario's rates as every variant changes them.
-- uses: plain_rates, variant_cases
SELECT * REPLACE (
    if(variant = 'no_migration', 0, din) AS din, if(variant = 'no_migration', 0, dout) AS dout,
    if(variant = 'no_migration', 0, fin) AS fin, if(variant = 'no_migration', 0, fout) AS fout,
    if(variant = 'high_birth', birth_rate * 1.1::DOUBLE, birth_rate) AS birth_rate,
    if(variant = 'low_death', death_rate * 0.9::DOUBLE, death_rate) AS death_rate)
FROM (SELECT * EXCLUDE (variant) FROM plain_rates)
JOIN (SELECT DISTINCT dem_id, variant FROM variant_cases) USING (dem_id)
