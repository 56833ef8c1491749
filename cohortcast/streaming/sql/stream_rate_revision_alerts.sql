-- The edits that blank or fill a rate, or move it by more than a tenth.
-- uses: rate_edits
SELECT row_id, rate_type, rate_version, yr, age, race_ethn, sex, lag(rate) OVER in_order AS old_rate, rate AS new_rate
FROM rate_edits
WINDOW in_order AS (PARTITION BY rate_type, rate_version, yr, age, race_ethn, sex ORDER BY row_id)
QUALIFY row_number() OVER in_order > 1
    AND ((old_rate IS NULL) != (rate IS NULL) OR abs(rate - old_rate) > 0.1::DOUBLE * abs(old_rate))
