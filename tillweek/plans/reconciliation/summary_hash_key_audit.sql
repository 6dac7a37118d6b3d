SELECT
    sectn_nm,
    src_nm,
    count(*) AS row_count,
    count(*) - count(hash_key) AS null_hash_rows,
    count(*) - count(fisc_wk_end_dt) AS null_date_rows,
    count(DISTINCT hash_key) AS distinct_hashes,
    count(DISTINCT hash_key) FILTER (sharing > 1) AS shared_hashes,
    max(sharing) AS max_rows_per_hash
FROM (
    SELECT *, count(hash_key) OVER (PARTITION BY sectn_nm, src_nm, hash_key) AS sharing
    FROM {{unpublished_summary}}
)
GROUP BY ALL
