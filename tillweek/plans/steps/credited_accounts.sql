SELECT * FROM {{credited_stores}}
