SELECT
    *,
    printf('%d%03d', fisc_yr, fisc_qtr)::INTEGER AS fisc_yr_qtr,
    printf('%d%03d', fisc_yr, fisc_pd)::INTEGER AS fisc_yr_pd
FROM ledger
