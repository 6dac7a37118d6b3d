SELECT least(
    max(fisc_dt) FILTER (contains(src_nm, 'feed_a')),
    max(fisc_dt) FILTER (contains(src_nm, 'feed_b'))
) AS cutoff_dt
FROM pos
