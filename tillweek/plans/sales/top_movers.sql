WITH changes AS (
    SELECT
        retlr_nm, gtin,
        coalesce(sum(sale_val) FILTER (age BETWEEN 0 AND 90), 0)::DECIMAL(28, 2) AS now_val,
        coalesce(sum(sale_val) FILTER (age BETWEEN 364 AND 454), 0)::DECIMAL(28, 2) AS old_val,
        (now_val - old_val)::DECIMAL(28, 2) AS change_val
    FROM {{aged_sales}}
    WHERE retlr_nm IS NOT NULL AND gtin IS NOT NULL
    GROUP BY retlr_nm, gtin
)
SELECT
    retlr_nm,
    if(change_val > 0, 'gain', 'decline') AS move_cd,
    row_number() OVER (
        PARTITION BY retlr_nm, move_cd ORDER BY abs(change_val) DESC, gtin
    )::INTEGER AS move_rank,
    gtin, now_val AS sale_val, old_val AS yr_ago_sale_val, change_val
FROM changes
WHERE change_val <> 0
QUALIFY move_rank <= 5
