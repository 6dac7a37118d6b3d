SELECT * EXCLUDE (window_cd) FROM {{pos_weekly_windows}} WHERE window_cd = 'CUR'
