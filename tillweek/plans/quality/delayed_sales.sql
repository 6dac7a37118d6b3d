-- Every sale with the UTC date of its load and the days from the sale to that date.
SELECT *, make_timestamp(epoch_us(load_ts))::DATE AS load_dt, (load_dt - fisc_dt)::INTEGER AS delay
FROM pos
