SELECT * FROM {{ledger_timeframes}} WHERE tmfrm_cd = 'QTD'
