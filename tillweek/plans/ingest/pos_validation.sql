SELECT * FROM {{checked_sales}} WHERE failed_rules <> ''
