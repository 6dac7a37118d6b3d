WITH spending AS (
    SELECT plan_to_nbr, fisc_yr_pd, (sum(amount) * 100)::HUGEINT AS spend
    FROM {{elapsed_postings}}
    WHERE meas_nm = 'TRADE' AND plan_to_nbr IS NOT NULL AND fisc_yr_pd IS NOT NULL
    GROUP BY ALL
),
stores AS (
    SELECT plan_to_nbr, fisc_yr_pd, sold_to_nbr, (sum(sale_val) * 100)::HUGEINT AS cents
    FROM {{calendar_sales}} JOIN {{store_accounts}} USING (sold_to_nbr)
    WHERE sale_val > 0
    GROUP BY ALL
),
marks AS (
    SELECT
        *,
        sum(cents) OVER (account ORDER BY sold_to_nbr) AS so_far,
        sum(cents) OVER account AS whole,
        coalesce(sign(spend) * ((2 * abs(spend) * so_far + whole) // (2 * whole)), spend) AS mark
    FROM spending LEFT JOIN stores USING (plan_to_nbr, fisc_yr_pd)
    WINDOW account AS (PARTITION BY plan_to_nbr, fisc_yr_pd)
)
SELECT
    plan_to_nbr, fisc_yr_pd, sold_to_nbr,
    (coalesce(cents, 0) * 0.01)::DECIMAL(28, 2) AS sale_val,
    ((mark - lag(mark, 1, 0) OVER in_order) * 0.01)::DECIMAL(28, 2) AS trade_val
FROM marks
WINDOW in_order AS (PARTITION BY plan_to_nbr, fisc_yr_pd ORDER BY sold_to_nbr)
