SELECT
    src_nm, retlr_nm, sold_to_nbr, gtin, fisc_wk_end_dt,
    coalesce(sum(sale_val) FILTER (shift = 0), 0)::DECIMAL(28, 2) AS sale_val,
    coalesce(sum(sale_val) FILTER (shift > 0), 0)::DECIMAL(28, 2) AS yr_ago_sale_val,
    coalesce(sum(sale_qty) FILTER (shift = 0), 0)::BIGINT AS sale_qty,
    coalesce(sum(sale_qty) FILTER (shift > 0), 0)::BIGINT AS yr_ago_sale_qty,
    coalesce(sum(sale_vol_lb_val) FILTER (shift = 0), 0)::DECIMAL(28, 2) AS sale_vol_lb_val,
    coalesce(sum(sale_vol_lb_val) FILTER (shift > 0), 0)::DECIMAL(28, 2) AS yr_ago_sale_vol_lb_val
FROM (SELECT *, unnest([0, 364]) AS shift FROM {{aged_sales}})
JOIN calendar ON fisc_dt + shift BETWEEN fisc_wk_end_dt - 6 AND fisc_wk_end_dt
WHERE age - shift BETWEEN 0 AND 413
GROUP BY ALL
