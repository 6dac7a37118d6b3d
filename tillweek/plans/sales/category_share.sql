WITH retailers AS (
    SELECT category, fisc_yr_pd, retlr_nm, coalesce(sum(sale_val), 0)::DECIMAL(28, 2) AS sale_val
    FROM {{calendar_sales}}
    WHERE retlr_nm IS NOT NULL
    GROUP BY ALL
),
old_retailers AS (
    SELECT category, fisc_yr_pd + 1000 AS fisc_yr_pd, retlr_nm, sale_val AS old_val FROM retailers
),
old_markets AS (
    SELECT category, fisc_yr_pd, sum(old_val) AS old_total FROM old_retailers GROUP BY ALL
)
SELECT
    retailers.*,
    sum(sale_val) OVER market::DECIMAL(28, 2) AS category_val,
    if(category_val > 0, sale_val::DOUBLE / category_val, NULL) AS sales_share,
    if(old_total > 0, coalesce(old_val, 0)::DOUBLE / old_total, NULL) AS yr_ago_sales_share,
    rank() OVER (market ORDER BY sale_val DESC) AS share_rank
FROM retailers
LEFT JOIN old_retailers USING (category, fisc_yr_pd, retlr_nm)
LEFT JOIN old_markets USING (category, fisc_yr_pd)
WINDOW market AS (PARTITION BY category, fisc_yr_pd)
