SELECT * FROM {{section_sales_value}}
