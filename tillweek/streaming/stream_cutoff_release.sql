SELECT
    src_nm, fisc_dt, count(*) AS row_count,
    coalesce(sum(sale_val), 0)::DECIMAL(28, 2) AS sale_val,
    coalesce(
        fisc_dt <= (SELECT max(fisc_dt) FROM pos WHERE contains(src_nm, 'feed_a'))
        AND fisc_dt <= (SELECT max(fisc_dt) FROM pos WHERE contains(src_nm, 'feed_b')),
        false
    ) AS is_released
FROM pos
WHERE fisc_dt IS NOT NULL
GROUP BY src_nm, fisc_dt
