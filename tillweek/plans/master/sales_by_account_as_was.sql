SELECT
    CASE op_cd
        WHEN 'U' THEN logged.plan_to_nbr
        WHEN 'D' THEN NULL
        ELSE master.plan_to_nbr
    END AS plan_to_nbr,
    fisc_yr_pd,
    count(*) AS row_count,
    count(op_cd) AS logged_rows,
    coalesce(sum(sale_val), 0)::DECIMAL(28, 2) AS sale_val
FROM {{calendar_sales}} AS sale
ASOF LEFT JOIN {{daily_changes}} AS logged
    ON logged.sold_to_nbr = sale.sold_to_nbr AND eff_dt <= fisc_dt
LEFT JOIN {{store_accounts}} AS master ON master.sold_to_nbr = sale.sold_to_nbr
WHERE fisc_dt IS NOT NULL
GROUP BY ALL
