-- Both sections, each with 0 in the other's measures.
SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, 'actl_|trade_|sale_|src_nm')),
    if(sectn_nm = 'SALES_PERFORMANCE', COLUMNS('actl_|trade_'), 0),
    if(sectn_nm = 'SALES_VALUE', COLUMNS('sale_'), 0),
    src_nm
FROM (FROM {{section_sales_performance}} UNION ALL BY NAME FROM {{section_sales_value}})
