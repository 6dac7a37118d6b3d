WITH weeks AS (
    SELECT
        retlr_nm, gtin, fisc_yr_wk,
        sum(sale_val)::DECIMAL(28, 2) AS sale_val,
        sum(sale_qty)::BIGINT AS sale_qty,
        sum(sale_val)::DOUBLE / sum(sale_qty) AS unit_price,
        sum(sale_val) FILTER (sale_vol_lb_val > 0)::DOUBLE
            / sum(sale_vol_lb_val) FILTER (sale_vol_lb_val > 0) AS price_per_lb
    FROM {{priced_sales}}
    WHERE retlr_nm IS NOT NULL
    GROUP BY ALL
)
SELECT
    now.*,
    earlier.unit_price AS yr_ago_unit_price,
    now.unit_price / earlier.unit_price AS price_ratio
FROM weeks AS now
LEFT JOIN weeks AS earlier
    ON earlier.retlr_nm = now.retlr_nm
    AND earlier.gtin = now.gtin
    AND earlier.fisc_yr_wk::INTEGER = now.fisc_yr_wk::INTEGER - 1000
