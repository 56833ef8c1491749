-- The older model's rates of each scenario by year and cohort.
-- uses: runnable, current_rates, current_draws
SELECT *
FROM (
    SELECT dem_id, yr, age, race_ethn, sex,
           max(rate) FILTER (rate_type = 'DIN') AS din, max(rate) FILTER (rate_type = 'DOUT') AS dout,
           max(rate) FILTER (rate_type = 'FIN') AS fin, max(rate) FILTER (rate_type = 'FOUT') AS fout,
           max(rate) FILTER (rate_type = 'BIRTH') AS birth_rate, max(rate) FILTER (rate_type = 'DEATH') AS death_rate,
           max(rate) FILTER (rate_type = 'INS') AS ins_ratio, max(rate) FILTER (rate_type = 'OTH') AS oth_ratio
    FROM runnable
    JOIN current_rates ON rate_version = legacy_rate_id AND yr BETWEEN start_yr AND end_yr
    WHERE rate_type IN ('DIN', 'DOUT', 'FIN', 'FOUT', 'DEATH', 'INS', 'OTH') OR (rate_type = 'BIRTH' AND sex = 'F')
    GROUP BY ALL
)
LEFT JOIN current_draws USING (yr, age, race_ethn, sex)
