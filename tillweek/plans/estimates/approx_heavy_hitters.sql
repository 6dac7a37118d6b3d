SELECT retlr_nm, gtin, count(*) AS row_estimate, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM pos
WHERE retlr_nm IS NOT NULL AND gtin IS NOT NULL
GROUP BY retlr_nm, gtin
QUALIFY row_estimate >= 0.002 * total_rows
