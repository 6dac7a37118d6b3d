WITH listings AS (
    SELECT sold_to_nbr, gtin, fisc_yr_pd, sum(sale_val) AS amount, sum(sale_qty) AS qty
    FROM {{priced_sales}}
    WHERE sold_to_nbr IS NOT NULL
    GROUP BY ALL
),
sized AS (
    SELECT
        *,
        sum(amount) OVER (PARTITION BY fisc_yr_pd, sold_to_nbr) AS store_size,
        sum(amount) OVER (PARTITION BY fisc_yr_pd) AS market_size,
        count(DISTINCT sold_to_nbr) OVER (PARTITION BY fisc_yr_pd) AS active_stores,
        (SELECT count(*) FROM calendar WHERE fisc_yr_pd = listings.fisc_yr_pd) AS weeks
    FROM listings
)
SELECT
    gtin, fisc_yr_pd, count(*) AS selling_stores,
    count(*) / max(active_stores) AS numeric_distribution,
    sum(store_size)::DOUBLE / max(market_size) AS weighted_distribution,
    sum(qty) / sum(weeks) AS units_per_store_week
FROM sized
GROUP BY ALL
