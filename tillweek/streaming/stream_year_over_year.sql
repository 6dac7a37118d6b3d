WITH weeks AS (
    SELECT sold_to_nbr, fisc_yr_wk, coalesce(sum(sale_val), 0)::DECIMAL(28, 2) AS amount
    FROM {{calendar_sales}}
    WHERE sold_to_nbr IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT sold_to_nbr, (fisc_yr_wk::INTEGER + 1000)::VARCHAR AS fisc_yr_wk, amount AS old_amount
    FROM weeks
)
SELECT
    sold_to_nbr, fisc_yr_wk,
    coalesce(amount, 0) AS sale_val,
    coalesce(old_amount, 0) AS yr_ago_sale_val,
    if(amount IS NULL, 'LY', if(old_amount IS NULL, 'CUR', 'BOTH')) AS avail
FROM weeks FULL JOIN earlier USING (sold_to_nbr, fisc_yr_wk)
WHERE fisc_yr_wk IN (SELECT fisc_yr_wk FROM calendar)
