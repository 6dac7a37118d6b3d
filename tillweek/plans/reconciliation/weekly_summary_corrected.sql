WITH single_names AS {{single_account_names}},
stores AS (
    SELECT DISTINCT ON (sold_to_nbr) *
    FROM {{eligible_accounts}}
    WHERE plan_to_nbr IS NOT NULL AND COLUMNS(['plan_to_nm', 'sold_to_nm']) NOT ILIKE '%inactive%'
    ORDER BY plan_to_nbr DESC, plan_to_nm DESC, sold_to_nm DESC
),
weeks AS (
    SELECT *, coalesce(retlr_nm IN ('Q&V', 'PENNY LANTERN', 'TORVEK CLUB'), false) AS is_routed
    FROM {{pos_year_over_year_balanced}}
    LEFT JOIN (
        SELECT DISTINCT ON (gtin) * FROM {{finished_products}} ORDER BY ALL DESC NULLS LAST
    ) USING (gtin)
),
credited AS (
    SELECT * FROM weeks JOIN stores USING (sold_to_nbr) WHERE NOT is_routed
    UNION ALL BY NAME
    SELECT
        * REPLACE ('NA' AS sold_to_nbr), 'NA' AS sold_to_nm, retlr_nm AS plan_to_nm,
        (
            SELECT min(nullif(plan_to_nbr, ''))
            FROM {{eligible_accounts}} AS named
            WHERE named.plan_to_nm = retlr_nm
        ) AS plan_to_nbr
    FROM weeks
    WHERE is_routed
),
sections AS (
    FROM {{section_sales_performance with account_names = FROM single_names}}
    UNION ALL BY NAME
    SELECT
        'SALES_VALUE' AS sectn_nm, 'NA' AS tmfrm_cd, {{common_cutoff}} AS latst_data_avail_dt,
        * REPLACE (
            if(plan_to_nbr <> '', lpad(plan_to_nbr, 10, '0'), '') AS plan_to_nbr,
            if(starts_with(plan_to_nm, 'Q&V'), 'Q&V', upper(plan_to_nm)) AS plan_to_nm
        )
    FROM credited
),
summed AS (
    SELECT
        sectn_nm, tmfrm_cd, fisc_wk_end_dt, latst_data_avail_dt,
        sold_to_nm, sold_to_nbr, plan_to_nm, plan_to_nbr,
        coalesce(COLUMNS(['catg_nm', 'dp_bu_cd', 'comrcl_catg_cd']), 'NA'),
        sum(if(sectn_nm = 'SALES_PERFORMANCE', COLUMNS('actl_|trade_'), 0)),
        coalesce(sum(COLUMNS('sale_val$')), 0)::DECIMAL(28, 2),
        coalesce(sum(COLUMNS('sale_qty$')), 0)::BIGINT,
        coalesce(sum(COLUMNS('sale_vol_lb_val$')), 0)::DECIMAL(28, 2),
        src_nm
    FROM sections
    GROUP BY ALL
)
SELECT *, md5(array_to_string([
    coalesce(length(label) || ':' || label, '-')
    FOR label IN [
        src_nm, sectn_nm, fisc_wk_end_dt::VARCHAR, tmfrm_cd, plan_to_nbr, plan_to_nm,
        catg_nm, dp_bu_cd, comrcl_catg_cd, sold_to_nbr
    ]
], '')) AS hash_key
FROM summed
