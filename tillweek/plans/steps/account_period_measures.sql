SELECT plan_to_nbr, fisc_yr_pd, sum(COLUMNS('^(actl|yr_ago)_')) FROM {{wide_postings}} GROUP BY ALL
