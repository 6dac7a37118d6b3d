WITH sales AS (SELECT * FROM {{aged_sales}} WHERE age BETWEEN 0 AND 805),
stores AS (
    SELECT *
    FROM {{eligible_accounts}}
    WHERE COLUMNS(['plan_to_nm', 'sold_to_nm']) NOT ILIKE '%inactive%'
),
checks (check_nm, severity, problem_count) AS (
    SELECT 'absent_feeds', 'blocking', count(*)
    FROM unnest(['feed_a', 'feed_b']) AS required (feed)
    WHERE NOT EXISTS (FROM pos WHERE contains(src_nm, feed) AND fisc_dt IS NOT NULL)
    UNION ALL
    SELECT 'unreadable_years', 'blocking', count(fisc_yr_wk)
    FROM sales WHERE NOT regexp_full_match(fisc_yr_wk[:4], '\s*[+-]?\d+\s*')
    UNION ALL
    SELECT 'sales_outside_calendar', 'warning', count(*)
    FROM sales ANTI JOIN calendar USING (fisc_yr_wk)
    UNION ALL
    SELECT 'unreadable_amounts', 'blocking', count(*)
    FROM {{ledger_typed_load}} WHERE load_status = 'blocking'
    UNION ALL
    SELECT 'postings_outside_calendar', 'warning', count(*)
    FROM {{reported_postings}} ANTI JOIN calendar USING (fisc_yr_pd) WHERE ytd_ytg_cd = 'YTD'
    UNION ALL
    SELECT 'repeated_stores', 'warning', count(sold_to_nbr) - count(DISTINCT sold_to_nbr)
    FROM stores
    UNION ALL
    SELECT 'extra_account_names', 'warning', count(plan_to_nbr) - count(DISTINCT plan_to_nbr)
    FROM {{account_names}}
    UNION ALL
    SELECT 'repeated_products', 'warning', count(gtin) - count(DISTINCT gtin)
    FROM {{finished_products}}
)
SELECT check_nm, problem_count, if(problem_count = 0, 'ok', severity) AS status_cd FROM checks
