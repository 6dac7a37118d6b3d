WITH RECURSIVE weeks AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sold_to_nbr, gtin ORDER BY fisc_wk_end_dt) AS step
    FROM {{weekly_units}}
),
smoothed AS (
    SELECT *, sale_qty::DOUBLE AS baseline_qty FROM weeks WHERE step = 1
    UNION ALL
    SELECT weeks.*, 0.8 * baseline_qty + 0.2 * least(weeks.sale_qty, 2 * baseline_qty)
    FROM smoothed
    JOIN weeks
        ON weeks.sold_to_nbr = smoothed.sold_to_nbr
        AND weeks.gtin = smoothed.gtin
        AND weeks.step = smoothed.step + 1
)
SELECT * EXCLUDE (step), sale_qty / baseline_qty AS lift_ratio FROM smoothed
