-- The summary without its audit columns, once deliveries, corrections and store changes are in.
WITH delivered AS (
    FROM pos
    UNION ALL BY NAME
    SELECT * EXCLUDE (reject_reason, rejected_line)
    FROM {{parsed_feed_lines}}
    WHERE reject_reason IS NULL
),
history AS (WITH pos AS (FROM delivered) FROM {{pos_restatement_merge}}),
store_master AS {{account_master_upsert}}
FROM (WITH pos AS (FROM history), accounts AS (FROM store_master) FROM {{unpublished_summary}})
