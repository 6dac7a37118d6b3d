SELECT * FROM ledger WHERE ytd_ytg_cd = 'YTD'
