WITH offers AS {{retailer_offers}},
earlier AS (
    SELECT retlr_nm, gtin, fisc_yr_pd + 1000 AS fisc_yr_pd, cents AS old_cents, qty AS old_qty
    FROM offers
),
sums AS (
    SELECT
        retlr_nm, fisc_yr_pd, sum(cents) AS now_total, sum(old_cents) AS old_total,
        sum(if(old_qty IS NULL, cents, 0)) AS gained,
        sum(if(qty IS NULL, old_cents, 0)) AS lost,
        sum(if(qty * old_qty > 0, cents, 0)) AS v1,
        sum(if(qty * old_qty > 0, old_cents, 0)) AS v0,
        sum(qty) FILTER (old_qty > 0) AS q1,
        sum(old_qty) FILTER (qty > 0) AS q0,
        coalesce(sum((2 * qty * old_cents + old_qty) // (2 * old_qty)), 0) AS at_old_prices,
        coalesce((2 * v0 * q1 + q0) // (2 * q0), 0) AS at_old_mix
    FROM offers FULL JOIN earlier USING (retlr_nm, gtin, fisc_yr_pd)
    GROUP BY retlr_nm, fisc_yr_pd
)
SELECT
    retlr_nm, fisc_yr_pd,
    (now_total * 0.01)::DECIMAL(28, 2) AS sale_val,
    (old_total * 0.01)::DECIMAL(28, 2) AS yr_ago_sale_val,
    ((v1 - at_old_prices) * 0.01)::DECIMAL(28, 2) AS price_val,
    ((at_old_mix - v0) * 0.01)::DECIMAL(28, 2) AS volume_val,
    ((at_old_prices - at_old_mix) * 0.01)::DECIMAL(28, 2) AS mix_val,
    (gained * 0.01)::DECIMAL(28, 2) AS new_val,
    (-lost * 0.01)::DECIMAL(28, 2) AS lost_val
FROM sums
WHERE now_total IS NOT NULL AND old_total IS NOT NULL
