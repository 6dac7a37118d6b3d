-- Sales whose stated week is in the calendar, with category, period and week-end date.
SELECT * FROM {{categorised_sales}} JOIN calendar USING (fisc_yr_wk)
