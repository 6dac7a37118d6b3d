WITH cells AS (
    SELECT sold_to_nbr, gtin, fisc_yr_wk, src_nm, coalesce(sum(sale_val), 0) AS sale_val
    FROM pos
    GROUP BY ALL
)
SELECT
    sold_to_nbr,
    one.src_nm AS first_src_nm,
    other.src_nm AS second_src_nm,
    count(*) AS shared_cells,
    count(*) FILTER (one.sale_val = other.sale_val) AS equal_cells,
    sum(one.sale_val)::DECIMAL(28, 2) AS first_sale_val,
    sum(other.sale_val)::DECIMAL(28, 2) AS second_sale_val,
    sum(abs(one.sale_val - other.sale_val))::DECIMAL(28, 2) AS abs_diff_val
FROM cells AS one JOIN cells AS other USING (sold_to_nbr, gtin, fisc_yr_wk)
WHERE one.src_nm < other.src_nm
GROUP BY ALL
