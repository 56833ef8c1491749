-- The three cohort rate versions of each runnable scenario.
-- uses: runnable
SELECT dem_id, start_yr, end_yr,
       unnest(['BIRTH', 'DEATH', 'HOUSEHOLDER']) AS rate_type,
       unnest([birth_rate_id, death_rate_id, householder_rate_id]) AS rate_version
FROM runnable
