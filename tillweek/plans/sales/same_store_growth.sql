WITH lengths AS (SELECT fisc_yr_pd, count(*) AS weeks FROM calendar GROUP BY ALL),
stores AS (
    SELECT
        retlr_nm, sold_to_nbr, fisc_yr_pd,
        coalesce(sum(sale_val), 0) AS amount,
        count(DISTINCT fisc_yr_wk) = max(weeks) AS is_whole
    FROM {{calendar_sales}} JOIN lengths USING (fisc_yr_pd)
    WHERE retlr_nm IS NOT NULL AND sold_to_nbr IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT retlr_nm, sold_to_nbr, fisc_yr_pd + 1000 AS fisc_yr_pd, is_whole, amount AS old_amount
    FROM stores
    WHERE is_whole
)
SELECT
    retlr_nm, fisc_yr_pd, count(*) AS store_count, count(old_amount) AS comparable_stores,
    sum(amount)::DECIMAL(28, 2) AS sale_val,
    sum(if(old_amount IS NULL, 0, amount))::DECIMAL(28, 2) AS comparable_val,
    coalesce(sum(old_amount), 0)::DECIMAL(28, 2) AS yr_ago_comparable_val,
    if(sum(old_amount) > 0, comparable_val::DOUBLE / yr_ago_comparable_val, NULL) AS sales_ratio
FROM stores LEFT JOIN earlier USING (retlr_nm, sold_to_nbr, fisc_yr_pd, is_whole)
GROUP BY retlr_nm, fisc_yr_pd
