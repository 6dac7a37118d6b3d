WITH RECURSIVE stores AS (
    SELECT DISTINCT sold_to_nbr, nullif(trim(tdlinx_nbr, ' ' || chr(9)), '') AS identifier
    FROM accounts
    WHERE sold_to_nbr IS NOT NULL
),
reachable (sold_to_nbr, member) AS (
    SELECT sold_to_nbr, sold_to_nbr FROM stores
    UNION
    SELECT reachable.sold_to_nbr, far.sold_to_nbr
    FROM reachable
    JOIN stores AS near ON near.sold_to_nbr = member
    JOIN stores AS far ON far.identifier = near.identifier
),
sales AS (SELECT sold_to_nbr AS member, sum(sale_val) AS sale_val FROM pos GROUP BY ALL)
SELECT
    sold_to_nbr,
    min(member) AS group_nbr,
    count(*) AS group_size,
    coalesce(sum(sale_val), 0)::DECIMAL(28, 2) AS group_sale_val
FROM reachable LEFT JOIN sales USING (member)
GROUP BY sold_to_nbr
