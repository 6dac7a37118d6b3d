SELECT
    src_nm, fisc_yr, fisc_wk, retlr_nm, sold_to_nbr, gtin, gtin_type_cd,
    COLUMNS('^(sale_.*)') AS 'yr_ago_\1'
FROM {{pos_weekly_windows}}
WHERE window_cd = 'LY'
