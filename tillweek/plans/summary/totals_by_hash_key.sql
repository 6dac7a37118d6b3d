SELECT
    hash_key,
    count(*) AS row_count,
    sum(sale_val) AS sale_val,
    sum(yr_ago_sale_val) AS yr_ago_sale_val
FROM {{unpublished_summary}}
WHERE sectn_nm = 'SALES_VALUE' AND hash_key IS NOT NULL
GROUP BY hash_key
