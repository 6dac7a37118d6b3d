SELECT
    src_nm, fisc_yr, fisc_wk, retlr_nm, sold_to_nbr, gtin, gtin_type_cd,
    coalesce(COLUMNS('sale_'), 0),
    avail, sold_to_nm, plan_to_nbr, plan_to_nm,
    coalesce(COLUMNS(['catg_nm', 'dp_bu_cd', 'comrcl_catg_cd']), 'NA'),
    fisc_wk_end_dt
FROM {{pos_enriched}}
