WITH weeks AS {{weekly_units}},
gaps AS (
    SELECT
        sold_to_nbr, gtin, fisc_wk_end_dt AS last_dt,
        lead(fisc_wk_end_dt) OVER listing AS back_dt,
        count(*) OVER run_up AS run_up_weeks,
        avg(sale_qty) OVER run_up AS base_qty
    FROM weeks
    WINDOW
        listing AS (PARTITION BY sold_to_nbr, gtin ORDER BY fisc_wk_end_dt),
        run_up AS (
            PARTITION BY sold_to_nbr, gtin ORDER BY fisc_wk_end_dt RANGE INTERVAL 21 DAYS PRECEDING
        )
)
SELECT
    sold_to_nbr, gaps.gtin, last_dt + 7 AS first_wk_end_dt,
    ((back_dt - last_dt) // 7 - 1)::INTEGER AS gap_weeks,
    count(DISTINCT fisc_wk_end_dt)::INTEGER AS open_weeks,
    base_qty,
    base_qty * open_weeks AS lost_qty
FROM gaps JOIN weeks USING (sold_to_nbr)
WHERE run_up_weeks = 4 AND base_qty >= 3 AND back_dt > last_dt + 7
    AND fisc_wk_end_dt > last_dt AND fisc_wk_end_dt < back_dt
GROUP BY sold_to_nbr, gaps.gtin, last_dt, back_dt, base_qty
