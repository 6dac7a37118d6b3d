WITH names AS (
    SELECT
        plan_to_nbr,
        count(DISTINCT plan_to_nm) FILTER (plan_to_nm NOT ILIKE '%inactive%') AS active_names
    FROM {{eligible_accounts}}
    GROUP BY plan_to_nbr
),
postings AS (
    SELECT
        *,
        dp_bu_cd IN ('K1', 'ORVELLE', 'N&I', 'INSURGENT BRANDS') AS in_unit,
        ytd_ytg_cd = 'YTD' AS elapsed,
        fisc_yr = max(fisc_yr) FILTER (in_unit AND elapsed) OVER () AS in_year
    FROM {{numbered_postings}}
)
SELECT
    src_nm,
    CASE
        WHEN in_unit IS NOT TRUE THEN 'other_unit'
        WHEN elapsed IS NOT TRUE THEN 'not_elapsed'
        WHEN in_year IS NOT TRUE THEN 'other_year'
        WHEN active_names IS NULL THEN 'no_eligible_account'
        WHEN active_names = 0 THEN 'inactive'
        WHEN active_names > 1 THEN 'multiplied'
        ELSE 'reported'
    END AS reason,
    count(*) AS row_count,
    coalesce(sum(actual_text::DECIMAL(28, 2)), 0)::DECIMAL(28, 2) AS net_sales
FROM postings LEFT JOIN names USING (plan_to_nbr)
WHERE meas_nm = 'NET SALES'
GROUP BY ALL
