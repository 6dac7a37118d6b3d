WITH reports AS (
    SELECT src_nm, sold_to_nbr, fisc_wk_end_dt, coalesce(sum(sale_val), 0)::DOUBLE AS week_val
    FROM {{calendar_sales}}
    WHERE src_nm IS NOT NULL AND sold_to_nbr IS NOT NULL
    GROUP BY ALL
),
market AS (SELECT fisc_wk_end_dt, avg(week_val) AS average_val FROM reports GROUP BY ALL),
steady_gaps AS (
    SELECT
        src_nm, sold_to_nbr, first_wk_end_dt, last_wk_end_dt,
        if(sum(average_val) > 0, sum(week_val) / sum(average_val), NULL) AS relative_size
    FROM {{store_reporting_gaps}}
    JOIN reports USING (src_nm, sold_to_nbr)
    JOIN market USING (fisc_wk_end_dt)
    WHERE fisc_wk_end_dt BETWEEN first_wk_end_dt - 28 AND last_wk_end_dt + 28
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT
    src_nm, sold_to_nbr, fisc_wk_end_dt, relative_size, relative_size * average_val AS estimated_val
FROM steady_gaps
JOIN calendar ON fisc_wk_end_dt BETWEEN first_wk_end_dt AND last_wk_end_dt
LEFT JOIN market USING (fisc_wk_end_dt)
