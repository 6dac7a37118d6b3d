SELECT gtin, upper(COLUMNS(['catg_nm', 'dp_bu_cd', 'comrcl_catg_cd']))
FROM products
WHERE comrcl_catg_cd NOT ILIKE 'wip'
