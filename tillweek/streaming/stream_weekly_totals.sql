SELECT
    src_nm, retlr_nm, fisc_yr_wk, count(*) AS row_count,
    sum(sale_val)::DECIMAL(28, 2) AS sale_val,
    sum(sale_qty)::BIGINT AS sale_qty,
    sum(sale_vol_lb_val)::DECIMAL(28, 2) AS sale_vol_lb_val,
    max(fisc_dt) AS last_fisc_dt
FROM pos
GROUP BY ALL
