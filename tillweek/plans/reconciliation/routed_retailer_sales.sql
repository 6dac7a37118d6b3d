WITH weeks AS (
    SELECT retlr_nm, src_nm, fisc_yr_wk, fisc_wk_end_dt, sum(COLUMNS('^sale_'))
    FROM pos JOIN calendar USING (fisc_yr_wk)
    WHERE retlr_nm IN ('Q&V', 'PENNY LANTERN', 'TORVEK CLUB')
    GROUP BY ALL
)
SELECT
    now.retlr_nm, now.src_nm, now.fisc_yr_wk, now.fisc_wk_end_dt,
    (
        SELECT coalesce(min(nullif(plan_to_nbr, '')), '')
        FROM {{eligible_accounts}}
        WHERE plan_to_nm = now.retlr_nm
    ) AS plan_to_nbr,
    coalesce(now.sale_val, 0)::DECIMAL(28, 2) AS sale_val,
    coalesce(earlier.sale_val, 0)::DECIMAL(28, 2) AS yr_ago_sale_val,
    coalesce(now.sale_qty, 0)::BIGINT AS sale_qty,
    coalesce(earlier.sale_qty, 0)::BIGINT AS yr_ago_sale_qty,
    coalesce(now.sale_vol_lb_val, 0)::DECIMAL(28, 2) AS sale_vol_lb_val,
    coalesce(earlier.sale_vol_lb_val, 0)::DECIMAL(28, 2) AS yr_ago_sale_vol_lb_val
FROM weeks AS now
LEFT JOIN weeks AS earlier
    ON earlier.retlr_nm = now.retlr_nm
    AND earlier.src_nm IS NOT DISTINCT FROM now.src_nm
    AND earlier.fisc_yr_wk::INTEGER = now.fisc_yr_wk::INTEGER - 1000
