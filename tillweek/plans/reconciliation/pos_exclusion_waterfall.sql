WITH eligible AS {{eligible_accounts}},
active AS (
    FROM eligible WHERE sold_to_nm NOT ILIKE '%inactive%' AND plan_to_nm NOT ILIKE '%inactive%'
),
explained AS (
    SELECT src_nm, sale_val, CASE
        WHEN age IS NULL THEN 'no_date'
        WHEN age < 0 THEN 'after_cutoff'
        WHEN age > 805 THEN 'too_old'
        WHEN NOT EXISTS (FROM accounts WHERE sold_to_nbr = sale.sold_to_nbr) THEN 'unknown_store'
        WHEN NOT EXISTS (FROM eligible WHERE sold_to_nbr = sale.sold_to_nbr) THEN 'ineligible_store'
        WHEN retlr_nm IS NULL OR retlr_nm IN ('Q&V', 'PENNY LANTERN', 'TORVEK CLUB')
            THEN 'routed_retailer'
        WHEN NOT EXISTS (FROM active WHERE sold_to_nbr = sale.sold_to_nbr) THEN 'inactive'
        WHEN NOT EXISTS (
            FROM active WHERE sold_to_nbr = sale.sold_to_nbr AND plan_to_nbr IS NOT NULL
        ) THEN 'no_account'
        ELSE 'reported'
    END AS reason
    FROM {{aged_sales}} AS sale
)
SELECT src_nm, reason, count(*) AS row_count, coalesce(sum(sale_val), 0)::DECIMAL(28, 2) AS sale_val
FROM explained
GROUP BY ALL
