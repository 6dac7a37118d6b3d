WITH periods AS (
    SELECT
        [plan_to_nbr, catg_nm, meas_nm] AS series, fisc_yr, fisc_pd,
        sum(amount) AS posted, sum(yr_ago_amount) AS stated
    FROM {{elapsed_postings}}
    WHERE fisc_yr_pd IS NOT NULL
    GROUP BY ALL
)
SELECT
    now.series[1] AS plan_to_nbr, now.series[2] AS catg_nm, now.series[3] AS meas_nm,
    now.fisc_yr, now.fisc_pd,
    now.stated::DECIMAL(28, 2) AS stated_val,
    coalesce(earlier.posted, 0)::DECIMAL(28, 2) AS posted_val,
    (stated_val - posted_val)::DECIMAL(28, 2) AS diff_val
FROM periods AS now
LEFT JOIN periods AS earlier
    ON earlier.series IS NOT DISTINCT FROM now.series
    AND earlier.fisc_yr = now.fisc_yr - 1
    AND earlier.fisc_pd = now.fisc_pd
WHERE now.fisc_yr - 1 IN (SELECT fisc_yr FROM periods) AND diff_val <> 0
