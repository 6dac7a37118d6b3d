WITH priced AS (
    SELECT
        src_nm, fisc_dt, retlr_nm, sold_to_nbr, gtin, sale_val, sale_qty,
        (((sale_val::DECIMAL(28, 2) * 200)::HUGEINT + sale_qty) // (2 * sale_qty) * 0.01)
            ::DECIMAL(18, 2) AS unit_price
    FROM pos
    WHERE gtin IS NOT NULL AND sale_val > 0 AND sale_qty > 0
),
medians AS (SELECT gtin, quantile_disc(unit_price, 0.5) AS median_price FROM priced GROUP BY gtin)
SELECT priced.*, median_price, if(unit_price > median_price, 'high', 'low') AS outlier_cd
FROM priced JOIN medians USING (gtin)
WHERE unit_price > 4 * median_price OR 4 * unit_price < median_price
