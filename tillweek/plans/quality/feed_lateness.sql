SELECT
    src_nm, retlr_nm, row_count,
    delays[(row_count * 50 + 99) // 100] AS median_days,
    delays[(row_count * 95 + 99) // 100] AS p95_days,
    delays[(row_count * 99 + 99) // 100] AS p99_days,
    delays[row_count] AS max_days,
    late_rows, late_sale_val
FROM (
    SELECT
        src_nm, retlr_nm, count(*) AS row_count, list(delay ORDER BY delay) AS delays,
        count(*) FILTER (delay > 7) AS late_rows,
        coalesce(sum(sale_val) FILTER (delay > 7), 0)::DECIMAL(28, 2) AS late_sale_val
    FROM {{delayed_sales}}
    WHERE fisc_dt IS NOT NULL
    GROUP BY ALL
)
