SELECT max(fisc_wk_end_dt) AS closing_dt
FROM calendar
SEMI JOIN (
    SELECT max(fisc_yr_pd) FILTER (ytd_ytg_cd = 'YTD') AS fisc_yr_pd FROM {{wide_postings}}
) USING (fisc_yr_pd)
