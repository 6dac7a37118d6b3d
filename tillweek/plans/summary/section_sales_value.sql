SELECT
    'SALES_VALUE' AS sectn_nm, 'NA' AS tmfrm_cd,
    fisc_wk_end_dt, {{common_cutoff}} AS latst_data_avail_dt,
    sold_to_nm, sold_to_nbr, plan_to_nm, plan_to_nbr, catg_nm, dp_bu_cd, comrcl_catg_cd,
    coalesce(COLUMNS('sale_val$'), 0),
    coalesce(COLUMNS('sale_qty$'), 0),
    coalesce(COLUMNS('sale_vol_lb_val$'), 0),
    src_nm
FROM {{pos_enriched}}
WHERE COLUMNS(['plan_to_nm', 'sold_to_nm']) NOT ILIKE '%inactive%'
