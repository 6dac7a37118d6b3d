WITH sales AS (
    SELECT *, min(fisc_wk_end_dt) OVER (PARTITION BY gtin) AS launch_wk_end_dt
    FROM {{calendar_sales}}
    WHERE sold_to_nbr IS NOT NULL AND gtin IS NOT NULL AND sale_val > 0
    QUALIFY launch_wk_end_dt - min(fisc_wk_end_dt) OVER () >= 91
)
SELECT DISTINCT
    gtin,
    ((fisc_wk_end_dt - launch_wk_end_dt) // 7)::INTEGER AS weeks_since_launch,
    launch_wk_end_dt,
    count(DISTINCT sold_to_nbr) OVER this_week AS selling_stores,
    count(DISTINCT sold_to_nbr) OVER so_far AS stores_reached,
    sum(sale_val) OVER this_week::DECIMAL(28, 2) AS sale_val,
    sum(sale_val) OVER so_far::DECIMAL(28, 2) AS cumulative_val
FROM sales
WINDOW
    this_week AS (PARTITION BY gtin, fisc_wk_end_dt),
    so_far AS (PARTITION BY gtin ORDER BY fisc_wk_end_dt)
