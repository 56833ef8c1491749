-- The totals of each stored run, region and year.
-- uses: stored_totals
SELECT * FROM stored_totals
