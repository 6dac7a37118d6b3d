SELECT
    src_nm,
    coalesce(regexp_matches(src_nm, 'feed_[ab]'), false) AS is_required,
    count(*) AS row_count,
    min(fisc_dt) AS first_dt,
    max(fisc_dt) AS last_dt,
    cutoff_dt,
    count(*) FILTER (age < 0) AS held_back_rows
FROM {{aged_sales}}
GROUP BY ALL
