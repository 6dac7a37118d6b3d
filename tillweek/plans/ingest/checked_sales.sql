-- Every sale with the names of the rules that it breaks.
SELECT pos.*, concat_ws(
    ',',
    if(
        fisc_dt IS NULL OR list_bool_or([
            coalesce(trim(label, ' '), '') = '' FOR label IN [src_nm, retlr_nm, sold_to_nbr, gtin]
        ]),
        'missing_key', NULL
    ),
    if(fisc_dt IS NOT NULL AND (pos.fisc_yr_wk = week.fisc_yr_wk) IS NOT TRUE, 'wrong_week', NULL),
    if(
        sold_to_nbr IS NOT NULL AND NOT EXISTS (FROM accounts WHERE sold_to_nbr = pos.sold_to_nbr),
        'unknown_store', NULL
    ),
    if(
        gtin IS NOT NULL AND NOT EXISTS (FROM products WHERE gtin = pos.gtin),
        'unknown_product', NULL
    ),
    if(sale_val IS NULL OR sale_qty IS NULL, 'missing_measure', NULL),
    if(sign(sale_val) <> sign(sale_qty), 'sign_mismatch', NULL),
    if(fisc_dt > make_timestamp(epoch_us(load_ts))::DATE, 'future_date', NULL)
) AS failed_rules
FROM pos LEFT JOIN {{calendar_days}} AS week USING (fisc_dt)
