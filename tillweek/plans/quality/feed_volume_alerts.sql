WITH counts AS (
    SELECT src_nm, retlr_nm, fisc_wk_end_dt, count(*) AS delivered
    FROM {{calendar_sales}}
    WHERE src_nm IS NOT NULL AND retlr_nm IS NOT NULL
    GROUP BY ALL
),
weeks AS (
    SELECT src_nm, retlr_nm, fisc_wk_end_dt, coalesce(delivered, 0) AS row_count
    FROM (SELECT src_nm, retlr_nm, min(fisc_wk_end_dt) AS first_dt FROM counts GROUP BY ALL)
    JOIN calendar ON fisc_wk_end_dt >= first_dt
    LEFT JOIN counts USING (src_nm, retlr_nm, fisc_wk_end_dt)
    WHERE fisc_wk_end_dt <= {{common_cutoff}}
),
histories AS (
    SELECT
        *,
        if(count(*) OVER past = 8, quantile_disc(row_count, 0.5) OVER past, NULL) AS usual_rows,
        sum(row_count) OVER (series ROWS 7 PRECEDING) / 8 AS recent_mean
    FROM weeks
    WINDOW series AS (PARTITION BY src_nm, retlr_nm ORDER BY fisc_wk_end_dt),
        past AS (
            PARTITION BY src_nm, retlr_nm ORDER BY fisc_wk_end_dt
            ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
        )
),
expectations AS (
    SELECT
        now.* EXCLUDE (recent_mean),
        if(
            now.row_count = 0,
            reported.recent_mean * ((now.fisc_wk_end_dt - reported.fisc_wk_end_dt) // 7),
            now.usual_rows
        ) AS expected_rows
    FROM histories AS now
    ASOF JOIN (FROM histories WHERE row_count > 0) AS reported
        USING (src_nm, retlr_nm, fisc_wk_end_dt)
)
SELECT *, if(row_count = 0, 'missing', if(row_count < expected_rows, 'low', 'high')) AS alert_cd
FROM expectations
WHERE abs(row_count - expected_rows) > greatest(
    expected_rows / 2, 2.1 * sqrt((expected_rows + greatest(row_count, expected_rows)) / 2)
)
