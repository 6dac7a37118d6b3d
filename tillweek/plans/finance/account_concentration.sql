WITH yearly AS (
    SELECT fisc_yr, plan_to_nbr, sum(amount)::DECIMAL(28, 2) AS net_sales
    FROM {{elapsed_postings}}
    WHERE meas_nm = 'NET SALES' AND plan_to_nbr IS NOT NULL AND fisc_yr IS NOT NULL
    GROUP BY ALL
    HAVING net_sales > 0
),
ranked AS (
    SELECT
        *,
        row_number() OVER ranking AS sales_rank,
        sum(net_sales) OVER ranking AS so_far,
        sum(net_sales) OVER (PARTITION BY fisc_yr) AS whole
    FROM yearly
    WINDOW ranking AS (PARTITION BY fisc_yr ORDER BY net_sales DESC, plan_to_nbr)
)
SELECT
    * EXCLUDE (so_far, whole),
    so_far::DOUBLE / whole AS cumulative_share,
    CASE
        WHEN so_far - net_sales < 0.80 * whole THEN 'A'
        WHEN so_far - net_sales < 0.95 * whole THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
