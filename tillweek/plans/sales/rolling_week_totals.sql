WITH sales AS (
    SELECT sold_to_nbr, fisc_wk_end_dt AS sold_dt, coalesce(sum(sale_val), 0) AS amount
    FROM {{calendar_sales}}
    GROUP BY ALL
),
spans AS (
    SELECT sold_to_nbr, min(sold_dt) AS first_dt, max(sold_dt) AS last_dt FROM sales GROUP BY ALL
),
aged AS (
    SELECT *, (fisc_wk_end_dt - sold_dt) // 7 AS age
    FROM spans
    JOIN calendar ON fisc_wk_end_dt BETWEEN first_dt AND last_dt
    JOIN sales USING (sold_to_nbr)
)
SELECT
    sold_to_nbr, fisc_wk_end_dt,
    sum(if(age = 0, amount, 0))::DECIMAL(28, 2) AS sale_val,
    sum(if(age BETWEEN 0 AND 3, amount, 0))::DECIMAL(28, 2) AS last_4_val,
    sum(if(age BETWEEN 0 AND 12, amount, 0))::DECIMAL(28, 2) AS last_13_val,
    sum(if(age BETWEEN 0 AND 51, amount, 0))::DECIMAL(28, 2) AS last_52_val,
    sum(if(age BETWEEN 52 AND 64, amount, 0))::DECIMAL(28, 2) AS yr_ago_last_13_val
FROM aged
GROUP BY ALL
