WITH days AS (
    SELECT
        fisc_dt,
        unnest(['PTD', 'QTD', 'YTD']) AS tmfrm_cd,
        fisc_yr_pd // 1000 AS fisc_yr,
        unnest([fisc_yr_pd, (fisc_yr_pd % 1000 + 2) // 3, 0]) AS part
    FROM {{calendar_days}}
),
timeframes AS (
    SELECT tmfrm_cd, min(fisc_dt) AS first_dt
    FROM days
    GROUP BY tmfrm_cd, fisc_yr, part
    HAVING {{common_cutoff}} BETWEEN min(fisc_dt) AND max(fisc_dt)
)
SELECT
    tmfrm_cd, retlr_nm, category,
    coalesce(sum(sale_val) FILTER (shift = 0), 0)::DECIMAL(28, 2) AS sale_val,
    coalesce(sum(sale_val) FILTER (shift > 0), 0)::DECIMAL(28, 2) AS yr_ago_sale_val,
    coalesce(sum(sale_qty) FILTER (shift = 0), 0)::BIGINT AS sale_qty,
    coalesce(sum(sale_qty) FILTER (shift > 0), 0)::BIGINT AS yr_ago_sale_qty
FROM (SELECT *, unnest([0, 364]) AS shift FROM {{categorised_sales}})
JOIN timeframes ON fisc_dt + shift >= first_dt
WHERE fisc_dt + shift <= {{common_cutoff}}
GROUP BY ALL
