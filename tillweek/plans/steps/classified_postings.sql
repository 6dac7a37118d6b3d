SELECT ledger.*, comrcl_catg_cd FROM ledger LEFT JOIN {{category_rules}} USING (catg_nm, dp_bu_cd)
