SELECT *
FROM accounts
WHERE NOT list_contains(
    ['CANADA L3', 'REMARKETING', 'PUREPLAY E-COMMERCE', 'SPECIALTY'], -- excluded channels
    upper(hier_d_sales_mgmt_a_nm)
)
