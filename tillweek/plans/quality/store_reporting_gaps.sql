SELECT
    src_nm, sold_to_nbr,
    fisc_wk_end_dt + 7 AS first_wk_end_dt,
    next_dt - 7 AS last_wk_end_dt,
    ((next_dt - fisc_wk_end_dt) // 7 - 1)::INTEGER AS missing_weeks
FROM (
    SELECT *, lead(fisc_wk_end_dt) OVER reports AS next_dt
    FROM {{calendar_sales}}
    WHERE src_nm IS NOT NULL AND sold_to_nbr IS NOT NULL
    WINDOW reports AS (PARTITION BY src_nm, sold_to_nbr ORDER BY fisc_wk_end_dt)
)
WHERE next_dt > fisc_wk_end_dt + 7
