SELECT * FROM {{section_sales_value}} WHERE plan_to_nbr IS NOT NULL
