SELECT weeks.*, fisc_wk_end_dt
FROM {{current_weeks}} AS weeks LEFT JOIN calendar ON fisc_yr_wk = fisc_yr || fisc_wk
