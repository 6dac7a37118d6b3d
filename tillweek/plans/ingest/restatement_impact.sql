WITH corrections AS (
    SELECT
        restate_id, op_cd, src_nm, fisc_dt, winner.sale_val AS new_val,
        count(load_ts) AS old_rows, sum(pos.sale_val) AS old_val
    FROM {{winning_restatements}} AS winner
    LEFT JOIN pos USING (src_nm, fisc_dt, retlr_nm, sold_to_nbr, gtin, gtin_type_cd)
    GROUP BY ALL
)
SELECT
    src_nm,
    fisc_yr_pd,
    count(*) FILTER (op_cd = 'U' AND old_rows > 0) AS replaced_records,
    count(*) FILTER (op_cd = 'U' AND old_rows = 0) AS added_records,
    count(*) FILTER (op_cd = 'D' AND old_rows > 0) AS withdrawn_records,
    count(*) FILTER (op_cd = 'D' AND old_rows = 0) AS unmatched_withdrawals,
    coalesce(sum(old_val), 0)::DECIMAL(28, 2) AS old_sale_val,
    coalesce(sum(new_val) FILTER (op_cd = 'U'), 0)::DECIMAL(28, 2) AS new_sale_val,
    (new_sale_val - old_sale_val)::DECIMAL(28, 2) AS change_val
FROM corrections LEFT JOIN {{calendar_days}} USING (fisc_dt)
GROUP BY src_nm, fisc_yr_pd
