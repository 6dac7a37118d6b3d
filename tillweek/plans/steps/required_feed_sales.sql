SELECT * FROM pos WHERE regexp_matches(src_nm, 'feed_[ab]')
