-- Yearly population and its components of change.
-- uses: stored_trend
SELECT * FROM stored_trend WHERE yr > 2010
