SELECT *
FROM {{reported_postings}}
WHERE ytd_ytg_cd = 'YTD'
QUALIFY fisc_yr_qtr = max(fisc_yr_qtr) OVER ()
