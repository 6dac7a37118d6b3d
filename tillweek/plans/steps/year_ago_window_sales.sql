SELECT * EXCLUDE (cutoff_dt, age) FROM {{aged_sales}} WHERE age BETWEEN 364 AND 805
