SELECT
    *,
    if(list_count([UNPACK(COLUMNS(*)::VARCHAR)]) = 9, md5(concat(*COLUMNS(*))), NULL) AS hash_key
FROM (
    SELECT
        src_nm, sectn_nm, fisc_wk_end_dt, tmfrm_cd, plan_to_nbr, plan_to_nm,
        catg_nm, dp_bu_cd, comrcl_catg_cd
    FROM {{section_sales_value}}
)
