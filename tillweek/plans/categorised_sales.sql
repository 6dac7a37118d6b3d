-- Every sale once, with its category.
SELECT pos.*, coalesce(master_category, 'NA') AS category
FROM pos LEFT JOIN {{product_categories}} USING (gtin)
