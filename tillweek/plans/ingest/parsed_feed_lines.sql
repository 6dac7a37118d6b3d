WITH split AS (
    SELECT line_txt, [nullif(trim(field, ' '), '') FOR field IN string_split(line_txt, '|')] AS f
    FROM pos_feed_lines
    WHERE line_txt <> '' AND NOT starts_with(line_txt, 'src_nm|')
),
checked AS (
    SELECT
        line_txt,
        CASE
            WHEN len(f) <> 10 THEN 'field_count'
            WHEN list_count([f[1], f[2], f[5], f[6]]) < 4 THEN 'missing_key'
            WHEN NOT regexp_full_match(f[2], '\d{4}-\d{2}-\d{2}')
                OR starts_with(f[2], '0000')
                OR try_cast(f[2] AS DATE) IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(f[8], '-?\d{1,16}(\.\d{1,2})?')
                OR NOT regexp_full_match(f[9], '-?\d{1,16}')
                OR NOT regexp_full_match(f[10], '-?\d{1,16}(\.\d{1,2})?') THEN 'bad_number'
        END AS reject_reason,
        if(reject_reason IS NULL, f, NULL) AS good
    FROM split
)
SELECT
    good[1] AS src_nm, good[2]::DATE AS fisc_dt, good[3] AS fisc_yr_wk, good[4] AS retlr_nm,
    good[5] AS sold_to_nbr, good[6] AS gtin, good[7] AS gtin_type_cd,
    good[8]::DECIMAL(18, 2) AS sale_val,
    good[9]::BIGINT AS sale_qty,
    good[10]::DECIMAL(18, 2) AS sale_vol_lb_val,
    reject_reason,
    if(reject_reason IS NULL, NULL, line_txt) AS rejected_line
FROM checked
