SELECT
    'SALES_PERFORMANCE' AS sectn_nm, tmfrm_cd,
    closing_dt AS fisc_wk_end_dt, closing_dt AS latst_data_avail_dt,
    'NA' AS sold_to_nm, 'NA' AS sold_to_nbr, plan_to_nm, plan_to_nbr,
    catg_nm, dp_bu_cd, comrcl_catg_cd,
    COLUMNS('_(nsv|gsv|kg_val)$'),
    COLUMNS('(.*)_kg_val$') * 2.20462 AS '\1_lb_val',
    COLUMNS('_(prft|trade)_val$'),
    src_nm
FROM (SELECT *, {{closing_date}} AS closing_dt FROM {{ledger_timeframes}})
WHERE plan_to_nm NOT ILIKE '%inactive%'
