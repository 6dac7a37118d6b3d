WITH marked AS (
    SELECT
        *,
        fisc_yr_qtr = max(fisc_yr_qtr) OVER () AS "QTD",
        fisc_yr = max(fisc_yr) OVER () AS "YTD"
    FROM {{ledger_wide}}
    WHERE ytd_ytg_cd = 'YTD'
)
SELECT
    plan_to_nm, plan_to_nbr, tmfrm_cd, catg_nm, dp_bu_cd, comrcl_catg_cd, src_nm,
    sum(COLUMNS('^(actl|yr_ago)_'))
FROM marked UNPIVOT (applies FOR tmfrm_cd IN ("QTD", "YTD"))
WHERE applies
GROUP BY ALL
