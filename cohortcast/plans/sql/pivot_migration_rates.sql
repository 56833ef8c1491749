-- The mean of all entries of each long-form migration rate.
SELECT rate_version, yr, age, race_ethn, sex,
       avg(rate) FILTER (rate_type = 'DIN') AS din, avg(rate) FILTER (rate_type = 'DOUT') AS dout,
       avg(rate) FILTER (rate_type = 'FIN') AS fin, avg(rate) FILTER (rate_type = 'FOUT') AS fout
FROM cohort_rates
WHERE rate_type IN ('DIN', 'DOUT', 'FIN', 'FOUT') AND rate IS NOT NULL
  AND yr IS NOT NULL AND age IS NOT NULL AND race_ethn IS NOT NULL AND sex IS NOT NULL
GROUP BY ALL
