SELECT
    grouping(plan_to_nbr, comrcl_catg_cd, fisc_wk_end_dt)::INTEGER AS level_id,
    plan_to_nbr, comrcl_catg_cd, fisc_wk_end_dt,
    sum(sale_val) AS sale_val,
    sum(yr_ago_sale_val) AS yr_ago_sale_val,
    count(DISTINCT sold_to_nbr) AS store_count,
    if(sum(yr_ago_sale_val) > 0, sum(sale_val)::DOUBLE / sum(yr_ago_sale_val), NULL) AS sales_ratio
FROM {{section_sales_value}}
WHERE plan_to_nbr IS NOT NULL
GROUP BY CUBE (plan_to_nbr, comrcl_catg_cd, fisc_wk_end_dt)
HAVING count(*) > 0
