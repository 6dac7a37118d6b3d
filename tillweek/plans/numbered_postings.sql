-- Every posting with its padded account, its period keys and the amounts that are readable.
SELECT
    * EXCLUDE (number) REPLACE (lpad(plan_to_nbr, 10, '0') AS plan_to_nbr),
    fisc_yr * 1000 + fisc_qtr AS fisc_yr_qtr,
    fisc_yr * 1000 + fisc_pd AS fisc_yr_pd,
    nullif(regexp_extract(actl_meas_val, number, 1), '') AS actual_text,
    nullif(regexp_extract(actl_yr_ago_meas_val, number, 1), '') AS yr_ago_text
FROM (SELECT *, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$' AS number FROM ledger)
