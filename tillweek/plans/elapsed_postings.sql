-- Postings of ended periods, with amounts in cents and 0 for unreadable ones.
SELECT
    *,
    coalesce(actual_text::DECIMAL(28, 2), 0) AS amount,
    coalesce(yr_ago_text::DECIMAL(28, 2), 0) AS yr_ago_amount
FROM {{numbered_postings}}
WHERE ytd_ytg_cd = 'YTD'
