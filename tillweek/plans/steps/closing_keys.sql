SELECT max(COLUMNS('^fisc_yr')) FROM {{reported_postings}} WHERE ytd_ytg_cd = 'YTD'
