WITH items AS (
    SELECT
        category, fisc_yr_pd, gtin,
        sum(sale_qty)::DOUBLE AS qty,
        sum(sale_val)::DOUBLE / sum(sale_qty) AS price,
        dense_rank() OVER (PARTITION BY category ORDER BY fisc_yr_pd) AS step
    FROM {{priced_sales}}
    GROUP BY category, fisc_yr_pd, gtin
),
links AS (
    SELECT
        now.category, now.fisc_yr_pd, count(earlier.gtin) AS matched_products,
        coalesce(sqrt(
            sum(now.price * earlier.qty) / sum(earlier.price * earlier.qty)
            * sum(now.price * now.qty) FILTER (earlier.qty > 0) / sum(earlier.price * now.qty)
        ), 1) AS link_ratio
    FROM items AS now
    LEFT JOIN items AS earlier ON earlier.gtin = now.gtin AND earlier.step = now.step - 1
    GROUP BY ALL
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY category ORDER BY fisc_yr_pd) AS price_index
FROM links
