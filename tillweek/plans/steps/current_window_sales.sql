SELECT * EXCLUDE (cutoff_dt, age) FROM {{aged_sales}} WHERE age BETWEEN 0 AND 413
