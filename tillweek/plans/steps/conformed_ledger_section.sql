SELECT
    * EXCLUDE (src_nm),
    NULL::DECIMAL(28, 2) AS sale_val, NULL::DECIMAL(28, 2) AS yr_ago_sale_val,
    NULL::BIGINT AS sale_qty, NULL::BIGINT AS yr_ago_sale_qty,
    NULL::DECIMAL(28, 2) AS sale_vol_lb_val, NULL::DECIMAL(28, 2) AS yr_ago_sale_vol_lb_val,
    src_nm, NULL::VARCHAR AS hash_key,
    NULL::TIMESTAMPTZ AS audit_dprct_ts, NULL::TIMESTAMPTZ AS audit_upld_ts,
    NULL::TIMESTAMPTZ AS audit_cre_ts, NULL::TIMESTAMPTZ AS audit_updt_ts
FROM {{section_sales_performance}}
