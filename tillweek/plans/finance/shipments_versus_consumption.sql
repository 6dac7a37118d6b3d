WITH shipped AS (
    SELECT plan_to_nbr, fisc_yr_pd, round(sum(amount) * 2.20462, 2) AS pounds
    FROM {{elapsed_postings}}
    WHERE meas_nm = 'KILOS'
    GROUP BY ALL
),
sold AS (
    SELECT plan_to_nbr, fisc_yr_pd, sum(sale_vol_lb_val) AS pounds
    FROM {{calendar_sales}} JOIN {{store_accounts}} USING (sold_to_nbr)
    GROUP BY ALL
)
SELECT
    plan_to_nbr,
    fisc_yr_pd,
    coalesce(shipped.pounds, 0)::DECIMAL(28, 2) AS shipped_lb,
    coalesce(sold.pounds, 0)::DECIMAL(28, 2) AS sold_lb,
    sum(shipped_lb - sold_lb) OVER (
        PARTITION BY plan_to_nbr, fisc_yr_pd // 1000 ORDER BY fisc_yr_pd
    )::DECIMAL(28, 2) AS stock_build_lb
FROM shipped FULL JOIN sold USING (plan_to_nbr, fisc_yr_pd)
WHERE plan_to_nbr IS NOT NULL AND fisc_yr_pd IS NOT NULL
