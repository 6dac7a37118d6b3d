SELECT DISTINCT unnest([
    max(fisc_dt) FILTER (contains(src_nm, 'feed_a')),
    max(fisc_dt) FILTER (contains(src_nm, 'feed_b'))
]) AS last_dt
FROM pos
