SELECT fisc_yr_wk, fisc_yr_wk[:4] || fisc_yr_wk[-3:] AS calendar_key FROM pos
