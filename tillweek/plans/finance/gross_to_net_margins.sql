SELECT
    plan_to_nbr, catg_nm, val_curr_cd, fisc_yr, fisc_qtr,
    sum(if(meas_nm = 'GROSS SALES', amount, 0))::DECIMAL(28, 2) AS gross_sales,
    sum(if(meas_nm = 'TRADE', amount, 0))::DECIMAL(28, 2) AS trade_spend,
    sum(if(meas_nm = 'NET SALES', amount, 0))::DECIMAL(28, 2) AS net_sales,
    sum(if(meas_nm = 'GROSS PROFIT 2', amount, 0))::DECIMAL(28, 2) AS gross_profit,
    sum(if(meas_nm = 'KILOS', amount, 0))::DECIMAL(28, 2) AS kilos,
    if(gross_sales > 0, trade_spend::DOUBLE / gross_sales, NULL) AS trade_rate,
    if(net_sales > 0, gross_profit::DOUBLE / net_sales, NULL) AS margin_rate,
    if(kilos > 0, net_sales::DOUBLE / (kilos * 2.20462), NULL) AS net_price_per_lb
FROM {{elapsed_postings}}
GROUP BY plan_to_nbr, catg_nm, val_curr_cd, fisc_yr, fisc_qtr
