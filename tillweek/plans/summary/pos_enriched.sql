SELECT
    sales.*, sold_to_nm, plan_to_nbr, plan_to_nm, catg_nm, dp_bu_cd, comrcl_catg_cd, fisc_wk_end_dt
FROM {{pos_year_over_year}} AS sales
JOIN {{credited_stores}} AS stores
    ON stores.sold_to_nbr = sales.sold_to_nbr
    AND stores.retlr_nm IS NOT DISTINCT FROM sales.retlr_nm
LEFT JOIN {{finished_products}} USING (gtin)
LEFT JOIN calendar ON fisc_yr_wk = fisc_yr || fisc_wk
