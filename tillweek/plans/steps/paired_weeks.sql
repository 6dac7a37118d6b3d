SELECT * EXCLUDE (avail) FROM {{pos_year_over_year}}
