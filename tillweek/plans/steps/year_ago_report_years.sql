SELECT fisc_yr_wk, CAST(CAST(fisc_yr_wk[:4] AS INTEGER) + 1 AS VARCHAR) AS report_yr FROM pos
