-- The least factor on domestic in-migration that reaches the state's net migration.
-- uses: first_year, outside_figures
WITH cells AS (
    SELECT dem_id, region_id, start_yr AS yr, greatest(persons, 0) AS persons, greatest(din, 0) AS din,
           greatest(dout, 0) AS dout, greatest(fin, 0) AS fin, greatest(fout, 0) AS fout
    FROM first_year
    WHERE mobile
),
trials AS (
    SELECT dem_id, region_id, target, factor,
           sum(round_even(inflow * factor, 0) + other_flows)::BIGINT AS net_migration
    FROM (
        SELECT dem_id, region_id, amount AS target, unnest(generate_series(0, 8192)) / 1024 AS factor,
               persons * din AS inflow,
               round_even(persons * fin, 0) - round_even(persons * dout, 0) - round_even(persons * fout, 0)
                   AS other_flows
        FROM cells
        JOIN outside_figures USING (region_id, yr)
        WHERE publisher = 'state' AND measure_name = 'net_migration' AND amount IS NOT NULL
    )
    GROUP BY ALL
)
SELECT *, net_migration >= target AS reached
FROM trials
WHERE reached OR factor = 8
QUALIFY row_number() OVER (PARTITION BY dem_id, region_id ORDER BY factor) = 1
