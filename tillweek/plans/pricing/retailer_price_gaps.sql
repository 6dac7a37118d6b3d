WITH offers AS (SELECT *, (2 * cents + qty) // (2 * qty) AS price FROM {{retailer_offers}})
SELECT
    gtin, fisc_yr_pd, own.retlr_nm,
    count(*) + 1 AS retailer_count,
    (own.price * 0.01)::DECIMAL(18, 2) AS unit_price,
    ((2 * sum(other.cents) + sum(other.qty)) // (2 * sum(other.qty)) * 0.01)::DECIMAL(18, 2)
        AS rest_price,
    (unit_price - rest_price)::DECIMAL(18, 2) AS price_gap,
    count(*) FILTER (other.price < own.price) + 1 AS price_rank
FROM offers AS own JOIN offers AS other USING (gtin, fisc_yr_pd)
WHERE other.retlr_nm <> own.retlr_nm
GROUP BY gtin, fisc_yr_pd, own.retlr_nm, own.price
