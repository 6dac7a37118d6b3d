SELECT * FROM accounts WHERE regexp_matches(tdlinx_nbr, '[^ ]')
