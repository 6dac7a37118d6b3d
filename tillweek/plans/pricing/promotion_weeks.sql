WITH weeks AS (
    SELECT
        sold_to_nbr, gtin, fisc_wk_end_dt, sum(sale_qty)::BIGINT AS qty,
        (((sum(sale_val) * 200)::HUGEINT + qty) // (2 * qty) * 0.01)::DECIMAL(18, 2) AS price
    FROM {{priced_sales}}
    GROUP BY sold_to_nbr, gtin, fisc_wk_end_dt
)
SELECT
    sold_to_nbr, gtin, now.fisc_wk_end_dt,
    now.price AS unit_price,
    quantile_disc(past.price, 0.5) AS regular_price,
    now.qty AS sale_qty,
    quantile_disc(past.qty, 0.5) AS base_qty,
    now.qty - base_qty AS extra_qty
FROM weeks AS now JOIN weeks AS past USING (sold_to_nbr, gtin)
WHERE now.fisc_wk_end_dt - past.fisc_wk_end_dt BETWEEN 7 AND 56
GROUP BY sold_to_nbr, gtin, now.fisc_wk_end_dt, now.price, now.qty
HAVING count(*) >= 4 AND now.price <= 0.9 * regular_price
