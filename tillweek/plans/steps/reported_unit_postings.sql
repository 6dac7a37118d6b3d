SELECT * FROM ledger WHERE dp_bu_cd IN ('K1', 'ORVELLE', 'N&I', 'INSURGENT BRANDS')
