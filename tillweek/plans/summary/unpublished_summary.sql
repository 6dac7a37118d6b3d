-- The summary without its audit columns.
SELECT
    * REPLACE (
        coalesce(catg_nm, 'NA') AS catg_nm,
        coalesce(dp_bu_cd, 'NA') AS dp_bu_cd,
        coalesce(comrcl_catg_cd, 'NA') AS comrcl_catg_cd,
        if(list_count(hash_key) = 9, md5(array_to_string(hash_key, '')), NULL) AS hash_key
    )
FROM (
    SELECT *, [
        src_nm, sectn_nm, strftime(fisc_wk_end_dt, '%Y-%m-%d'), tmfrm_cd, plan_to_nbr, plan_to_nm,
        catg_nm, dp_bu_cd, comrcl_catg_cd
    ] AS hash_key
    FROM {{stacked_sections}}
    WHERE plan_to_nbr IS NOT NULL
)
