WITH RECURSIVE offers AS {{retailer_offers}},
levels (step, retlr_nm, price_level) AS (
    SELECT DISTINCT 0, retlr_nm, 1::DOUBLE FROM offers
    UNION ALL
    SELECT step + 1, retlr_nm, raw / (sum(raw * cents) OVER () / sum(cents) OVER ())
    FROM (
        SELECT step, retlr_nm, sum(cents) AS cents, sum(cents) / sum(qty * common_price) AS raw
        FROM (
            SELECT *, sum(cents / price_level) OVER item / sum(qty) OVER item AS common_price
            FROM offers JOIN levels USING (retlr_nm)
            WINDOW item AS (PARTITION BY gtin, fisc_yr_pd)
        )
        GROUP BY step, retlr_nm
    )
    WHERE step < 10
)
SELECT
    retlr_nm, (sum(cents) * 0.01)::DECIMAL(28, 2) AS sale_val, count(*) AS item_count, price_level
FROM offers JOIN levels USING (retlr_nm)
WHERE step = 10
GROUP BY ALL
