-- Each snapshot is the section with a fixed date in place of the computed cut-off.
SELECT * FROM {{section_sales_value with common_cutoff = DATE '2023-12-30'}}
UNION ALL
SELECT * FROM {{section_sales_value with common_cutoff = DATE '2024-03-30'}}
UNION ALL
SELECT * FROM {{section_sales_value with common_cutoff = DATE '2024-06-29'}}
