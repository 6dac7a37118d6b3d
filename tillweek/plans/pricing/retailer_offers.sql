-- Value in cents and quantity per retailer, barcode and period.
SELECT retlr_nm, gtin, fisc_yr_pd, (sum(sale_val) * 100)::HUGEINT AS cents, sum(sale_qty) AS qty
FROM {{priced_sales}}
WHERE retlr_nm IS NOT NULL
GROUP BY ALL
