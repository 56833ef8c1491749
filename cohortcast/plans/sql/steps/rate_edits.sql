-- Each edit of a cohort rate that has a full key, once.
SELECT DISTINCT *
FROM cohort_rates
WHERE yr IS NOT NULL AND age IS NOT NULL AND race_ethn IS NOT NULL AND sex IS NOT NULL
