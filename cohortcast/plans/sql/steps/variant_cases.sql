-- Each scenario's base cells, once for every variant.
-- uses: plain_cases
SELECT * REPLACE (unnest(['baseline', 'no_migration', 'high_birth', 'low_death']) AS variant) FROM plain_cases
