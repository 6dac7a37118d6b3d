-- One row of figures for each column of the table given as profiled_table.
SELECT *
FROM (
    SELECT struct_pack(
        row_count := count(*),
        null_count := count(*) - count(COLUMNS(*)),
        distinct_count := count(DISTINCT COLUMNS(*)),
        blank_count := count(if(trim(COLUMNS(*)::VARCHAR, ' ') = '', 1, NULL)),
        min_length := min(
            if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL)
        )::INTEGER,
        max_length := max(
            if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL)
        )::INTEGER
    )
    FROM {{profiled_table}}
) UNPIVOT (figures FOR column_nm IN (*))
