SELECT catg_nm, dp_bu_cd, comrcl_catg_cd, count(*) AS row_count
FROM ledger LEFT JOIN {{category_rules}} USING (catg_nm, dp_bu_cd)
GROUP BY ALL
