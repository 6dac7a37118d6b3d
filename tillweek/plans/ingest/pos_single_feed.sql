SELECT *
FROM pos
QUALIFY src_nm IS NULL OR fisc_yr_wk IS NULL OR coalesce(trim(sold_to_nbr, ' '), '') = ''
    OR rank() OVER (
        PARTITION BY sold_to_nbr, fisc_yr_wk
        ORDER BY contains(src_nm, 'feed_a') DESC NULLS LAST, contains(src_nm, 'feed_b') DESC, src_nm
    ) = 1
