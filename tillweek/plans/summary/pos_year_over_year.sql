WITH weeks AS {{pos_weekly_windows}},
this_year AS (SELECT * FROM weeks WHERE window_cd = 'CUR'),
last_year AS (
    SELECT * REPLACE (CAST(CAST(fisc_yr AS INTEGER) + 1 AS VARCHAR) AS fisc_yr)
    FROM weeks
    WHERE window_cd = 'LY'
)
SELECT
    src_nm, fisc_yr, fisc_wk, retlr_nm, sold_to_nbr, gtin,
    coalesce(this_year.gtin_type_cd, last_year.gtin_type_cd) AS gtin_type_cd,
    this_year.sale_val, this_year.sale_qty, this_year.sale_vol_lb_val,
    last_year.sale_val AS yr_ago_sale_val,
    last_year.sale_qty AS yr_ago_sale_qty,
    last_year.sale_vol_lb_val AS yr_ago_sale_vol_lb_val,
    if(this_year.fisc_wk IS NULL, 'LY', if(last_year.window_cd IS NULL, 'CUR', 'BOTH')) AS avail
FROM this_year FULL JOIN last_year USING (src_nm, fisc_yr, fisc_wk, retlr_nm, sold_to_nbr, gtin)
