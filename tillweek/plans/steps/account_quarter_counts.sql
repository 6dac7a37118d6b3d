SELECT plan_to_nbr, fisc_yr_qtr, count(*) AS row_count FROM {{reported_postings}} GROUP BY ALL
