SELECT
    plan_to_nbr, fisc_yr, fisc_qtr, fisc_pd, catg_nm, dp_bu_cd, val_curr_cd, ytd_ytg_cd,
    meas_nm, src_nm,
    actual_text::DOUBLE AS actl_val,
    yr_ago_text::DOUBLE AS yr_ago_val,
    CASE
        WHEN (actual_text IS NULL) = (actl_meas_val IS NULL)
            AND (yr_ago_text IS NULL) = (actl_yr_ago_meas_val IS NULL) THEN 'ok'
        WHEN dp_bu_cd IN ('K1', 'ORVELLE', 'N&I', 'INSURGENT BRANDS')
            AND meas_nm IN ('NET SALES', 'GROSS SALES', 'KILOS', 'GROSS PROFIT 2', 'TRADE')
            THEN 'blocking'
        ELSE 'unreadable'
    END AS load_status
FROM {{numbered_postings}}
