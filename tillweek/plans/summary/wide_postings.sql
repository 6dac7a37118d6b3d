-- Each posting of a reported unit, with its amounts in its measure's pair of columns.
SELECT
    *,
    if(meas_nm = 'NET SALES', actual, 0) AS actl_nsv,
    if(meas_nm = 'NET SALES', earlier, 0) AS yr_ago_actl_nsv,
    if(meas_nm = 'GROSS SALES', actual, 0) AS actl_gsv,
    if(meas_nm = 'GROSS SALES', earlier, 0) AS yr_ago_actl_gsv,
    if(meas_nm = 'KILOS', actual, 0) AS actl_net_kg_val,
    if(meas_nm = 'KILOS', earlier, 0) AS yr_ago_actl_net_kg_val,
    if(meas_nm = 'GROSS PROFIT 2', actual, 0) AS actl_gross_prft_val,
    if(meas_nm = 'GROSS PROFIT 2', earlier, 0) AS yr_ago_actl_gross_prft_val,
    if(meas_nm = 'TRADE', actual, 0) AS actl_trade_val,
    if(meas_nm = 'TRADE', earlier, 0) AS yr_ago_trade_val
FROM (
    SELECT
        * EXCLUDE (actl_meas_val, actl_yr_ago_meas_val, actual_text, yr_ago_text),
        actual_text::DOUBLE AS actual,
        yr_ago_text::DOUBLE AS earlier
    FROM {{numbered_postings}}
    WHERE dp_bu_cd IN ('K1', 'ORVELLE', 'N&I', 'INSURGENT BRANDS')
)
