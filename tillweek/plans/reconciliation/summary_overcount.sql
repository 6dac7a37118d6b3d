-- Sums the rows that each stage of the summary really has, and takes the differences.
WITH stores AS (
    SELECT retlr_nm, sold_to_nbr
    FROM {{credited_stores}}
    WHERE COLUMNS(['plan_to_nm', 'sold_to_nm']) NOT ILIKE '%inactive%' AND plan_to_nbr IS NOT NULL
),
stages AS (
    SELECT 1 AS step, src_nm, sale_val
    FROM {{pos_weekly_windows}} SEMI JOIN stores USING (retlr_nm, sold_to_nbr)
    WHERE window_cd = 'CUR'
    UNION ALL
    SELECT 2, src_nm, sale_val
    FROM {{pos_year_over_year}} SEMI JOIN stores USING (retlr_nm, sold_to_nbr)
    UNION ALL
    SELECT 3, src_nm, sale_val FROM {{pos_year_over_year}} JOIN stores USING (retlr_nm, sold_to_nbr)
    UNION ALL
    SELECT 4, src_nm, sale_val FROM {{unpublished_summary}}
),
totals AS (
    SELECT
        src_nm,
        coalesce(sum(sale_val) FILTER (step = 1), 0) AS once,
        coalesce(sum(sale_val) FILTER (step = 2), 0) AS paired,
        coalesce(sum(sale_val) FILTER (step = 3), 0) AS at_stores,
        coalesce(sum(sale_val) FILTER (step = 4), 0) AS shown
    FROM stages
    GROUP BY src_nm
    HAVING min(step) = 1
)
SELECT
    src_nm,
    once::DECIMAL(28, 2) AS once_val,
    (paired - once)::DECIMAL(28, 2) AS type_repeat_val,
    (at_stores - paired)::DECIMAL(28, 2) AS store_repeat_val,
    (shown - at_stores)::DECIMAL(28, 2) AS product_repeat_val,
    shown::DECIMAL(28, 2) AS summary_val
FROM totals
