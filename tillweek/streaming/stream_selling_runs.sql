WITH sales AS (
    SELECT *, fisc_dt - lag(fisc_dt) OVER (PARTITION BY sold_to_nbr, gtin ORDER BY fisc_dt) AS pause
    FROM pos
    WHERE sold_to_nbr IS NOT NULL AND gtin IS NOT NULL AND fisc_dt IS NOT NULL AND sale_qty > 0
),
starts AS (
    SELECT sold_to_nbr, gtin, fisc_dt, fisc_dt AS first_dt
    FROM sales
    WHERE pause IS NULL OR pause > 28
)
SELECT
    sold_to_nbr, gtin, first_dt, max(sales.fisc_dt) AS last_dt,
    count(*) AS row_count, sum(sale_qty)::BIGINT AS sale_qty
FROM sales ASOF JOIN starts USING (sold_to_nbr, gtin, fisc_dt)
GROUP BY ALL
