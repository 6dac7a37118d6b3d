SELECT * FROM {{ledger_timeframes}}
