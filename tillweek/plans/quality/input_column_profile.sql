WITH statistics AS (
    SELECT 'ledger' AS table_nm, * FROM {{column_statistics with profiled_table = FROM ledger}}
    UNION ALL SELECT 'pos', * FROM {{column_statistics with profiled_table = FROM pos}}
    UNION ALL SELECT 'accounts', * FROM {{column_statistics with profiled_table = FROM accounts}}
    UNION ALL SELECT 'products', * FROM {{column_statistics with profiled_table = FROM products}}
    UNION ALL SELECT 'calendar', * FROM {{column_statistics with profiled_table = FROM calendar}}
)
SELECT table_nm, column_nm, unnest(figures) FROM statistics
