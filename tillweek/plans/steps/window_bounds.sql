SELECT DISTINCT
    fisc_dt,
    fisc_dt - 413 AS current_from_dt,
    fisc_dt - 805 AS year_ago_from_dt,
    fisc_dt - 364 AS year_ago_to_dt
FROM pos
