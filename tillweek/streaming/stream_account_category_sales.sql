SELECT
    plan_to_nbr, category, fisc_wk_end_dt, count(*) AS row_count,
    coalesce(sum(sale_val), 0)::DECIMAL(28, 2) AS sale_val,
    coalesce(sum(sale_qty), 0)::BIGINT AS sale_qty
FROM {{categorised_sales}}
LEFT JOIN {{store_accounts}} USING (sold_to_nbr)
LEFT JOIN calendar USING (fisc_yr_wk)
GROUP BY ALL
