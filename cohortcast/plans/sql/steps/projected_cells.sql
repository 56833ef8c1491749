-- The cells of the base year and of every projected year.
-- uses: plain_cases AS cases, plain_rates AS case_rates
WITH RECURSIVE
ratios AS (
    SELECT variant, dem_id, region_id, age, race_ethn, sex, gq_type, mildep,
           persons / nullif(sum(persons) FILTER (gq_type = 'HHP') OVER cohort, 0) AS ratio
    FROM cases
    WINDOW cohort AS (PARTITION BY variant, dem_id, region_id, age, race_ethn, sex)
),
years AS (
    SELECT variant, dem_id, region_id, end_yr, start_yr - 1 AS yr, age, race_ethn, sex, gq_type, mildep,
           coalesce(persons, 0) AS persons, households
    FROM cases
    UNION ALL (
        WITH moved AS (
            SELECT cells.*, gq_type = 'HHP' AND mildep = 'N' AS mobile, fertile,
                   persons - round_even(persons * coalesce(dout, 0), 0) - round_even(persons * coalesce(fout, 0), 0)
                       AS stayers,
                   round_even(persons * coalesce(din, 0), 0) + round_even(persons * coalesce(fin, 0), 0) AS arrivals,
                   stayers - round_even(stayers * coalesce(death_rate, 1), 0) AS survivors,
                   round_even(stayers * coalesce(birth_rate, 0), 0) AS births,
                   trunc(0.51::DOUBLE * births + coalesce(random_number, 0)) AS boys
            FROM (SELECT * REPLACE (yr + 1 AS yr) FROM years WHERE yr < end_yr) AS cells
            LEFT JOIN case_rates USING (variant, dem_id, yr, age, race_ethn, sex)
        ),
        aged AS (
            SELECT variant, dem_id, region_id, end_yr, yr, least(age, 101) AS age, race_ethn, sex, gq_type, mildep,
                   mobile, sum(persons) AS persons
            FROM (
                SELECT * REPLACE (if(mobile, age + 1, age) AS age, if(mobile, survivors, persons) AS persons)
                FROM moved
                UNION ALL
                SELECT * REPLACE (0 AS persons) FROM moved WHERE mobile AND age = 0
            )
            GROUP BY ALL
        ),
        infants AS (
            SELECT variant, dem_id, region_id, age, race_ethn, sex,
                   born - round_even(born * coalesce(death_rate, 1), 0) AS infants
            FROM (
                SELECT variant, dem_id, region_id, yr, 0 AS age, race_ethn,
                       unnest(['M', 'F']) AS sex, unnest([sum(boys), sum(births - boys)]) AS born
                FROM moved
                WHERE mobile AND fertile
                GROUP BY variant, dem_id, region_id, yr, race_ethn
            )
            LEFT JOIN case_rates USING (variant, dem_id, yr, age, race_ethn, sex)
        ),
        joined AS (
            SELECT aged.* REPLACE (persons + if(mobile, coalesce(arrivals, 0) + coalesce(infants, 0), 0) AS persons)
            FROM aged
            LEFT JOIN (SELECT variant, dem_id, region_id, age, race_ethn, sex, arrivals FROM moved WHERE mobile)
                USING (variant, dem_id, region_id, age, race_ethn, sex)
            LEFT JOIN infants USING (variant, dem_id, region_id, age, race_ethn, sex)
        ),
        rebuilt AS (
            SELECT joined.* REPLACE (if(
                gq_type IN ('INS', 'OTH'),
                coalesce(round_even(sum(persons) FILTER (gq_type = 'HHP') OVER cohort * ratio, 0), 0),
                persons) AS persons)
            FROM joined
            LEFT JOIN ratios USING (variant, dem_id, region_id, age, race_ethn, sex, gq_type, mildep)
            WINDOW cohort AS (PARTITION BY variant, dem_id, region_id, age, race_ethn, sex)
        )
        SELECT variant, dem_id, region_id, end_yr, yr, age, race_ethn, sex, gq_type, mildep, persons::BIGINT,
               round_even(persons * coalesce(householder_rate, 0), 0)::BIGINT
        FROM rebuilt
        LEFT JOIN case_rates USING (variant, dem_id, yr, age, race_ethn, sex)
    )
)
SELECT * FROM years
