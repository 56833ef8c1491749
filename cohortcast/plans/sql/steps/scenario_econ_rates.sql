-- The current economic rates that each economic scenario selects.
WITH keyed AS (
    SELECT *,
           CASE WHEN rate_type IN ('lfpr', 'ur2') THEN [yr::VARCHAR, age_cat, sex, race]
                WHEN rate_type IN ('sector_share', 'annual_pay') THEN [yr::VARCHAR, sector]
                WHEN rate_type IN ('aigr', 'aigrm') THEN ['']
                ELSE [yr::VARCHAR] END AS own_key
    FROM econ_rates
    WHERE list_count(own_key) = len(own_key)
    QUALIFY row_number() OVER (PARTITION BY rate_type, rate_version, own_key ORDER BY row_id DESC) = 1
),
chosen AS (
    SELECT econ_id,
           unnest(['ur2', 'ur1', 'lfpr', 'sector_share', 'annual_pay', 'wtlh_lh', 'wh_whlh', 'jlw', 'trs_pct',
                   'annual_pay_hp', 'annual_pay_gq', 'aigr', 'aigrm']) AS rate_type,
           unnest([ur1_id, ur2_id, lfpr_id, ss_id, sp_id, oc_id, ic_id, lj_id, trs_id,
                   mp_id, mp_id, aigr_id, aigrm_id]) AS rate_version
    FROM econ_scenarios
)
SELECT econ_id, rate_type, yr, age_cat, sex, race AS race_ethn, sector, rate
FROM chosen
JOIN keyed USING (rate_type, rate_version)
