-- The current cohort rates.
-- uses: rate_edits
SELECT *
FROM rate_edits
QUALIFY row_number() OVER (PARTITION BY rate_type, rate_version, yr, age, race_ethn, sex ORDER BY row_id DESC) = 1
