-- One category per barcode; null where the master gives none.
SELECT gtin, min(upper(catg_nm)) AS master_category FROM products GROUP BY gtin
