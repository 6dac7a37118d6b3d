WITH trimmed AS (
    SELECT * REPLACE (
        nullif(trim(retlr_nm, ' '), '') AS retlr_nm,
        nullif(trim(sold_to_nbr, ' '), '') AS sold_to_nbr,
        nullif(trim(gtin, ' '), '') AS gtin
    )
    FROM pos
)
SELECT
    src_nm, fisc_dt, week.fisc_yr_wk, upper(retlr_nm) AS retlr_nm,
    repeat('0', 10 - length(sold_to_nbr)) || sold_to_nbr AS sold_to_nbr,
    repeat('0', 14 - length(gtin)) || gtin AS gtin,
    gtin_type_cd, sale_val, sale_qty, sale_vol_lb_val, load_ts, fisc_yr_pd
FROM trimmed LEFT JOIN {{calendar_days}} AS week USING (fisc_dt)
