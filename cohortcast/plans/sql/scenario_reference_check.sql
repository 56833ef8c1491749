-- The ids in scenarios and runs that are null or name nothing.
WITH named AS (
    SELECT 'dem_scenarios' AS table_name, dem_id AS owner_id, column_name, missing_id
    FROM dem_scenarios UNPIVOT INCLUDE NULLS (missing_id FOR column_name IN (
        base_population_id, migration_rate_id, birth_rate_id, death_rate_id, householder_rate_id, legacy_rate_id))
    UNION ALL
    SELECT 'econ_scenarios', econ_id, column_name, missing_id
    FROM econ_scenarios UNPIVOT INCLUDE NULLS (missing_id FOR column_name IN (COLUMNS(* EXCLUDE (econ_id))))
    UNION ALL
    SELECT 'model_runs', run_id, column_name, missing_id
    FROM model_runs UNPIVOT INCLUDE NULLS (missing_id FOR column_name IN (dem_id, econ_id))
),
known(column_name, missing_id) AS (
    SELECT 'base_population_id', base_population_id FROM base_population
    UNION SELECT 'migration_rate_id', migration_rate_id FROM migration_rates
    UNION SELECT 'birth_rate_id', rate_version FROM cohort_rates WHERE rate_type = 'BIRTH'
    UNION SELECT 'death_rate_id', rate_version FROM cohort_rates WHERE rate_type = 'DEATH'
    UNION SELECT 'householder_rate_id', rate_version FROM cohort_rates WHERE rate_type = 'HOUSEHOLDER'
    UNION SELECT 'legacy_rate_id', rate_version FROM cohort_rates
    UNION SELECT 'inc1_id', income_id FROM income_shares
    UNION SELECT 'dem_id', dem_id FROM dem_scenarios
    UNION SELECT 'econ_id', econ_id FROM econ_scenarios
    UNION SELECT CASE rate_type
        WHEN 'ur2' THEN 'ur1_id' WHEN 'ur1' THEN 'ur2_id' WHEN 'lfpr' THEN 'lfpr_id'
        WHEN 'sector_share' THEN 'ss_id' WHEN 'annual_pay' THEN 'sp_id' WHEN 'wtlh_lh' THEN 'oc_id'
        WHEN 'wh_whlh' THEN 'ic_id' WHEN 'jlw' THEN 'lj_id' WHEN 'trs_pct' THEN 'trs_id'
        WHEN 'annual_pay_hp' THEN 'mp_id' WHEN 'annual_pay_gq' THEN 'mp_id'
        WHEN 'aigr' THEN 'aigr_id' WHEN 'aigrm' THEN 'aigrm_id' END, rate_version FROM econ_rates
)
SELECT *
FROM named
ANTI JOIN known USING (column_name, missing_id)
WHERE NOT (column_name = 'legacy_rate_id' AND missing_id IS NULL)
