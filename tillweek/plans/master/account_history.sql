WITH changes AS {{daily_changes}},
openings AS (
    SELECT *
    FROM changes
    WINDOW timeline AS (PARTITION BY sold_to_nbr ORDER BY eff_dt)
    QUALIFY op_cd = 'U' AND (
        lag(op_cd) OVER timeline IS DISTINCT FROM 'U'
        OR lag(plan_to_nbr) OVER timeline IS DISTINCT FROM plan_to_nbr
        OR lag(hier_d_sales_mgmt_a_nm) OVER timeline IS DISTINCT FROM hier_d_sales_mgmt_a_nm
    )
),
endings AS (FROM openings UNION ALL FROM changes WHERE op_cd = 'D')
SELECT
    sold_to_nbr,
    row_number() OVER (PARTITION BY sold_to_nbr ORDER BY eff_dt)::INTEGER AS version_nbr,
    plan_to_nbr,
    hier_d_sales_mgmt_a_nm,
    eff_dt AS valid_from,
    (
        SELECT min(eff_dt)
        FROM endings
        WHERE sold_to_nbr = openings.sold_to_nbr AND eff_dt > openings.eff_dt
    ) AS valid_to
FROM openings
