-- Positive quantities of a barcode in a store and calendar week.
SELECT *
FROM {{calendar_sales}}
WHERE sold_to_nbr IS NOT NULL AND gtin IS NOT NULL AND sale_qty > 0
