WITH weeks AS (
    SELECT
        category, sold_to_nbr, gtin, fisc_yr_wk,
        ln(sum(sale_val)::DOUBLE / sum(sale_qty)) AS log_price,
        ln(sum(sale_qty)) AS log_units
    FROM {{priced_sales}}
    WHERE sold_to_nbr IS NOT NULL
    GROUP BY ALL
),
centred AS (
    SELECT
        *,
        log_price - avg(log_price) OVER listing AS x,
        log_units - avg(log_units) OVER listing AS y
    FROM weeks
    WINDOW listing AS (PARTITION BY sold_to_nbr, gtin)
)
SELECT
    category,
    count(DISTINCT (sold_to_nbr, gtin)) AS series_count,
    count(*) AS week_count,
    if(sum(x * x) >= 1e-9, sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred
GROUP BY category
