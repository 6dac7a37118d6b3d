WITH sums AS (
    SELECT
        plan_to_nbr, fisc_yr, fisc_qtr, fisc_pd, fisc_yr_qtr, fisc_yr_pd,
        catg_nm, dp_bu_cd, val_curr_cd, comrcl_catg_cd, ytd_ytg_cd, meas_nm, src_nm,
        sum(COLUMNS('^(actl|yr_ago)_'))
    FROM {{wide_postings}} LEFT JOIN {{category_rules}} USING (catg_nm, dp_bu_cd)
    GROUP BY ALL
)
SELECT sums.*, if(starts_with(plan_to_nm, 'Q&V'), 'Q&V', upper(plan_to_nm)) AS plan_to_nm
FROM sums LEFT JOIN {{account_names}} USING (plan_to_nbr)
