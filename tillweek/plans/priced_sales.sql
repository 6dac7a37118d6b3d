-- Sales of a barcode in a calendar week that have a price.
SELECT * FROM {{calendar_sales}} WHERE gtin IS NOT NULL AND sale_val > 0 AND sale_qty > 0
