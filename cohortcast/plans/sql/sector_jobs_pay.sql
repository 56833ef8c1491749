-- Jobs and pay by sector in every year of the sector shares.
-- uses: job_years, listed_sectors
SELECT run_id, region_id, yr, sector, sector_share, round_even(jobs_total * sector_share, 0)::BIGINT AS sector_jobs,
       annual_pay, round_even(sector_jobs * annual_pay, 0) AS tot_ann_job_pay
FROM (SELECT DISTINCT run_id, econ_id, region_id FROM job_years)
JOIN listed_sectors USING (econ_id)
LEFT JOIN job_years USING (run_id, econ_id, region_id, yr)
