WITH stores AS (
    SELECT
        retlr_nm, sold_to_nbr,
        coalesce(sum(sale_val), 0)::DECIMAL(28, 2) AS sale_val,
        count(*) OVER (PARTITION BY retlr_nm) AS retailer_stores,
        row_number() OVER (PARTITION BY retlr_nm ORDER BY md5(sold_to_nbr), sold_to_nbr) AS draw
    FROM pos
    WHERE retlr_nm IS NOT NULL AND sold_to_nbr IS NOT NULL
    GROUP BY retlr_nm, sold_to_nbr
)
SELECT
    retlr_nm, sold_to_nbr, retailer_stores,
    retailer_stores / count(*) OVER (PARTITION BY retlr_nm) AS panel_weight,
    sale_val,
    sale_val * panel_weight AS projected_val
FROM stores
WHERE draw <= (retailer_stores + 9) // 10
