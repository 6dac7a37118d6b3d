SELECT *, 'SALES_VALUE' AS sectn_nm, 'NA' AS tmfrm_cd, {{common_cutoff}} AS latst_data_avail_dt
FROM pos
