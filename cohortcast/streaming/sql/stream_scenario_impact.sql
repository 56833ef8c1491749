-- The rate edits that touch each scenario, by UTC day.
-- uses: scenario_versions, rate_edits
SELECT dem_id, to_timestamp(floor(epoch(loaded_at) / 86400) * 86400) AS day_start, rate_type,
       count(*) AS edits, min(yr) AS first_yr
FROM scenario_versions
JOIN rate_edits USING (rate_type, rate_version)
WHERE yr BETWEEN start_yr AND end_yr
GROUP BY ALL
