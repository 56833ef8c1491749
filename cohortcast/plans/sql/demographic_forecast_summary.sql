-- Population and its components of change by year.
-- uses: projected_cells, scenario_rate_extract
WITH opening AS (SELECT * REPLACE (yr + 1 AS yr) FROM projected_cells WHERE yr < end_yr),
moved AS (
    SELECT dem_id, region_id, yr, race_ethn, sex,
           round_even(persons * coalesce(dout, 0), 0) + round_even(persons * coalesce(fout, 0), 0) AS leavers,
           round_even(persons * coalesce(din, 0), 0) + round_even(persons * coalesce(fin, 0), 0) AS arrivals,
           round_even((persons - leavers) * coalesce(death_rate, 1), 0) AS deaths,
           round_even((persons - leavers) * coalesce(birth_rate, 0), 0) AS births,
           trunc(0.51::DOUBLE * births + coalesce(random_number, 0)) AS boys
    FROM opening
    LEFT JOIN scenario_rate_extract USING (dem_id, yr, age, race_ethn, sex)
    WHERE gq_type = 'HHP' AND mildep = 'N'
),
infant_deaths AS (
    SELECT dem_id, region_id, yr, round_even(born * death_rate, 0) AS deaths
    FROM (
        SELECT dem_id, region_id, yr, 0 AS age, race_ethn,
               unnest(['M', 'F']) AS sex, unnest([sum(boys), sum(births - boys)]) AS born
        FROM moved
        WHERE moved.sex = 'F'
        GROUP BY dem_id, region_id, yr, race_ethn
    )
    JOIN scenario_rate_extract USING (dem_id, yr, age, race_ethn, sex)
    SEMI JOIN opening USING (dem_id, region_id, yr, age, race_ethn, sex)
)
SELECT dem_id, region_id, yr, sum(persons)::BIGINT AS population, sum(households)::BIGINT AS households,
       coalesce(sum(leavers), 0)::BIGINT AS mig_out, coalesce(sum(arrivals), 0)::BIGINT AS mig_in,
       coalesce(sum(deaths), 0)::BIGINT AS deaths, coalesce(sum(births), 0)::BIGINT AS new_born
FROM (FROM projected_cells UNION ALL BY NAME FROM moved UNION ALL BY NAME FROM infant_deaths)
GROUP BY ALL
