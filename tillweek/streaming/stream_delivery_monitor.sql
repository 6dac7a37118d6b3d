SELECT
    src_nm, window_start_dt, count(*) AS row_count,
    count(*) FILTER (delay > 7) AS late_rows,
    count(*) FILTER (
        fisc_dt IS NULL OR sold_to_nbr IS NULL OR gtin IS NULL OR sale_val IS NULL
    ) AS incomplete_rows
FROM (SELECT *, load_dt - unnest(range(7))::INTEGER AS window_start_dt FROM {{delayed_sales}})
GROUP BY ALL
