WITH facts AS (
    SELECT 'store' AS key_kind, sold_to_nbr AS key_value FROM pos
    UNION ALL SELECT 'product', gtin FROM pos
    UNION ALL SELECT 'account', lpad(plan_to_nbr, 10, '0') FROM ledger
),
masters AS (
    SELECT 'store' AS kind, sold_to_nbr AS listed FROM accounts
    UNION ALL SELECT 'product', gtin FROM products
    UNION ALL SELECT 'account', plan_to_nbr FROM accounts GROUP BY plan_to_nbr, plan_to_nm
),
counted AS (
    SELECT *, (SELECT count(*) FROM masters WHERE kind = key_kind AND listed = key_value) AS found
    FROM (SELECT *, count(*) AS fact_rows FROM facts WHERE key_value IS NOT NULL GROUP BY ALL)
)
SELECT
    key_kind, key_value, if(found = 0, 'missing', 'repeated') AS problem,
    fact_rows, found AS master_rows, fact_rows * (found - 1) AS row_change
FROM counted
WHERE found <> 1
