SELECT DISTINCT * EXCLUDE (load_ts) FROM pos
