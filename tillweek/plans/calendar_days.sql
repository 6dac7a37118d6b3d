-- Every day of the calendar with its week and period.
SELECT fisc_wk_end_dt - unnest(range(7))::INTEGER AS fisc_dt, fisc_yr_wk, fisc_yr_pd FROM calendar
