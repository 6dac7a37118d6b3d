SELECT fisc_yr_wk, fisc_yr_wk[:4] AS fisc_yr, fisc_yr_wk[-3:] AS fisc_wk FROM pos
