-- The older model's cells in every projected year.
-- uses: runnable, base_cells, legacy_rate_extract
WITH RECURSIVE years AS (
    SELECT dem_id, region_id, start_yr, end_yr, start_yr - 1 AS yr, race_ethn, age, sex, gq_type, mildep, persons
    FROM runnable
    JOIN base_cells USING (base_population_id)
    WHERE legacy_rate_id IS NOT NULL
    UNION ALL (
        WITH moved AS (
            SELECT cells.*, gq_type = 'HHP' AND mildep = 'N' AS mobile,
                   persons - round_even(persons * dout, 0) - round_even(persons * fout, 0) AS stayers,
                   stayers - round_even(stayers * death_rate, 0)
                       + round_even(persons * din, 0) + round_even(persons * fin, 0) AS grown,
                   round_even(stayers * birth_rate, 0) AS births,
                   trunc(0.51::DOUBLE * births + random_number) AS boys
            FROM (SELECT * REPLACE (yr + 1 AS yr) FROM years WHERE yr < end_yr) AS cells
            LEFT JOIN legacy_rate_extract USING (dem_id, yr, age, race_ethn, sex)
        ),
        kept AS (
            SELECT * REPLACE (sum(persons) AS persons)
            FROM (
                SELECT dem_id, region_id, start_yr, end_yr, yr, race_ethn, if(mobile, age + 1, age) AS age, sex,
                       gq_type, mildep, if(mobile, grown, persons) AS persons
                FROM moved
                UNION ALL
                SELECT dem_id, region_id, start_yr, end_yr, yr, race_ethn, 0, unnest(['M', 'F']),
                       gq_type, mildep, unnest([coalesce(boys, 0), coalesce(births - boys, 0)])
                FROM moved
                WHERE mobile AND sex = 'F'
            )
            WHERE age <= 100 AND gq_type NOT IN ('INS', 'OTH')
            GROUP BY ALL
        )
        SELECT * REPLACE (persons::BIGINT AS persons) FROM kept
        UNION ALL
        SELECT dem_id, region_id, start_yr, end_yr, yr, race_ethn, age, sex, unnest(['INS', 'OTH']), 'N',
               unnest([coalesce(sum(round_even(persons * ins_ratio, 0)), 0),
                       coalesce(sum(round_even(persons * oth_ratio, 0)), 0)])::BIGINT
        FROM kept
        LEFT JOIN legacy_rate_extract USING (dem_id, yr, age, race_ethn, sex)
        WHERE gq_type = 'HHP'
        GROUP BY dem_id, region_id, start_yr, end_yr, yr, race_ethn, age, sex
    )
)
SELECT * FROM years WHERE yr >= start_yr
