WITH marked AS (
    SELECT *, age BETWEEN 0 AND 413 AS "CUR", age BETWEEN 364 AND 805 AS "LY" FROM {{aged_sales}}
)
SELECT
    window_cd, src_nm, fisc_yr_wk[:4] AS fisc_yr, fisc_yr_wk[-3:] AS fisc_wk,
    retlr_nm, sold_to_nbr, gtin, gtin_type_cd,
    sum(sale_val)::DECIMAL(28, 2) AS sale_val,
    sum(sale_qty)::BIGINT AS sale_qty,
    sum(sale_vol_lb_val)::DECIMAL(28, 2) AS sale_vol_lb_val
FROM marked UNPIVOT (applies FOR window_cd IN ("CUR", "LY"))
WHERE applies
GROUP BY ALL
