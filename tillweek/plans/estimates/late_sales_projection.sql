WITH sales AS (
    SELECT *, max(load_dt) OVER () - fisc_dt AS age
    FROM {{delayed_sales}}
    WHERE fisc_dt IS NOT NULL AND sale_val > 0
),
settled AS (SELECT src_nm, delay, sum(sale_val) AS amount FROM sales WHERE age >= 182 GROUP BY ALL),
open_days AS (
    SELECT src_nm, fisc_dt, age, sum(sale_val) AS loaded FROM sales WHERE age < 182 GROUP BY ALL
),
scaled AS (
    SELECT *, (
        SELECT coalesce(sum(amount)::DOUBLE / sum(amount) FILTER (delay <= age), 1)
        FROM settled
        WHERE src_nm IS NOT DISTINCT FROM open_days.src_nm
    ) AS scale
    FROM open_days
)
SELECT
    src_nm,
    fisc_wk_end_dt,
    sum(loaded)::DECIMAL(28, 2) AS loaded_val,
    sum(loaded * scale) AS expected_val,
    loaded_val / expected_val AS completeness
FROM scaled JOIN calendar ON fisc_dt BETWEEN fisc_wk_end_dt - 6 AND fisc_wk_end_dt
GROUP BY src_nm, fisc_wk_end_dt
