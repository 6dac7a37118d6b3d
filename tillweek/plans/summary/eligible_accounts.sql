SELECT *
FROM accounts
WHERE regexp_matches(tdlinx_nbr, '[^ ]')
    AND NOT list_contains(
        ['CANADA L3', 'REMARKETING', 'PUREPLAY E-COMMERCE', 'SPECIALTY'], -- excluded channels
        upper(hier_d_sales_mgmt_a_nm)
    )
