WITH marked AS (
    SELECT
        *,
        fisc_yr_pd = max(fisc_yr_pd) OVER () AS "PTD",
        fisc_yr_qtr = max(fisc_yr_qtr) OVER () AS "QTD",
        fisc_yr = max(fisc_yr) OVER () AS "YTD"
    FROM {{ledger_wide}}
    WHERE ytd_ytg_cd = 'YTD'
)
SELECT tmfrm_cd, plan_to_nbr, plan_to_nm, sum(actl_nsv) AS actl_nsv
FROM marked UNPIVOT (applies FOR tmfrm_cd IN ("PTD", "QTD", "YTD"))
WHERE applies
GROUP BY ALL
