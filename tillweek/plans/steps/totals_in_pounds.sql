SELECT *, COLUMNS('(.*)_kg_val$') * 2.20462 AS '\1_lb_val' FROM {{ledger_timeframes}}
