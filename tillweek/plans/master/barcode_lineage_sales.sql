WITH RECURSIVE successors AS (
    SELECT gtin AS reached, min(repl_gtin) AS successor
    FROM products
    WHERE repl_gtin IS NOT NULL
    GROUP BY gtin
),
barcodes AS (
    SELECT gtin, coalesce(sum(sale_val), 0)::DECIMAL(28, 2) AS sale_val
    FROM (SELECT gtin, sale_val FROM pos UNION ALL SELECT gtin, NULL FROM products)
    WHERE gtin IS NOT NULL
    GROUP BY gtin
),
walks (gtin, reached, visited) AS (
    SELECT gtin, gtin, [gtin] FROM barcodes
    UNION ALL
    SELECT gtin, successor, list_append(visited, successor)
    FROM walks JOIN successors USING (reached)
    WHERE NOT list_contains(visited, successor)
),
ends AS (FROM walks ANTI JOIN successors USING (reached))
SELECT
    gtin,
    coalesce(reached, gtin) AS current_gtin,
    (len(visited) - 1)::INTEGER AS hops,
    reached IS NULL AS is_looping,
    sale_val,
    sum(sale_val) OVER (PARTITION BY current_gtin)::DECIMAL(28, 2) AS lineage_sale_val
FROM barcodes LEFT JOIN ends USING (gtin)
