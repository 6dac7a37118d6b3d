-- Units per store, barcode and week.
SELECT sold_to_nbr, gtin, fisc_wk_end_dt, sum(sale_qty)::BIGINT AS sale_qty
FROM {{unit_sales}}
GROUP BY ALL
