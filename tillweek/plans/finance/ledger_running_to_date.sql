WITH periods AS (
    SELECT
        plan_to_nbr, val_curr_cd, meas_nm, fisc_yr, fisc_qtr, fisc_pd,
        sum(amount)::DECIMAL(28, 2) AS period_val, sum(yr_ago_amount) AS earlier
    FROM {{elapsed_postings}}
    WHERE fisc_yr_qtr IS NOT NULL AND fisc_pd IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (earlier),
    sum(period_val) OVER in_quarter::DECIMAL(28, 2) AS qtd_val,
    sum(period_val) OVER in_year::DECIMAL(28, 2) AS ytd_val,
    sum(earlier) OVER in_quarter::DECIMAL(28, 2) AS yr_ago_qtd_val,
    sum(earlier) OVER in_year::DECIMAL(28, 2) AS yr_ago_ytd_val
FROM periods
WINDOW
    in_quarter AS (
        PARTITION BY plan_to_nbr, val_curr_cd, meas_nm, fisc_yr, fisc_qtr ORDER BY fisc_pd
    ),
    in_year AS (PARTITION BY plan_to_nbr, val_curr_cd, meas_nm, fisc_yr ORDER BY fisc_pd)
