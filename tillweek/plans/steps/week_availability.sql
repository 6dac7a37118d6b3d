SELECT src_nm, fisc_yr, fisc_wk, retlr_nm, sold_to_nbr, gtin, gtin_type_cd, avail
FROM {{pos_year_over_year}}
