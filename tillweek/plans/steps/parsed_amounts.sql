SELECT
    actl_meas_val,
    try_cast(actl_meas_val AS DOUBLE) AS actl_val,
    actl_yr_ago_meas_val,
    try_cast(actl_yr_ago_meas_val AS DOUBLE) AS yr_ago_val
FROM {{reported_unit_postings}}
WHERE meas_nm IN ('NET SALES', 'GROSS SALES', 'KILOS', 'GROSS PROFIT 2', 'TRADE')
