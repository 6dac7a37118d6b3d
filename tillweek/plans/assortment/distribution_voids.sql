WITH recent AS (
    FROM {{aged_sales}}
    WHERE age BETWEEN 0 AND 90 AND sale_val > 0 AND sold_to_nbr IS NOT NULL AND gtin IS NOT NULL
),
stores AS (
    SELECT retlr_nm, sold_to_nbr, count(*) OVER (PARTITION BY retlr_nm) AS retailer_stores
    FROM recent
    GROUP BY retlr_nm, sold_to_nbr
),
barcodes AS (
    SELECT retlr_nm, gtin, count(DISTINCT sold_to_nbr) AS selling_stores, sum(sale_val) AS amount
    FROM recent
    GROUP BY ALL
)
SELECT
    retlr_nm, sold_to_nbr, gtin, retailer_stores, selling_stores,
    amount::DOUBLE / selling_stores AS expected_val
FROM stores JOIN barcodes USING (retlr_nm) ANTI JOIN recent USING (retlr_nm, sold_to_nbr, gtin)
WHERE selling_stores >= 2 AND 5 * selling_stores >= retailer_stores
