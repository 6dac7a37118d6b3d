SELECT * EXCLUDE (avail) FROM {{week_availability}}
