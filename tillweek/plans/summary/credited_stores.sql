-- For each retailer and eligible store with sales, the store name and account they are shown with.
WITH stores AS (
    SELECT *, coalesce(retlr_nm IN ('Q&V', 'PENNY LANTERN', 'TORVEK CLUB'), true) AS is_routed
    FROM (SELECT DISTINCT retlr_nm, sold_to_nbr FROM pos)
    JOIN {{eligible_accounts}} USING (sold_to_nbr)
)
SELECT retlr_nm, sold_to_nbr, sold_to_nm, plan_to_nbr, plan_to_nm FROM stores WHERE NOT is_routed
UNION ALL
SELECT retlr_nm, sold_to_nbr, NULL, coalesce(named.plan_to_nbr, ''), retlr_nm
FROM stores LEFT JOIN {{account_names}} AS named ON named.plan_to_nm = retlr_nm
WHERE is_routed
