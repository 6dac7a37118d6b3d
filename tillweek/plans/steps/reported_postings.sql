SELECT * EXCLUDE (actual_text, yr_ago_text)
FROM {{numbered_postings}}
WHERE dp_bu_cd IN ('K1', 'ORVELLE', 'N&I', 'INSURGENT BRANDS')
