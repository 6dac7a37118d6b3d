SELECT sold_to_nbr, upper(COLUMNS('_nm$')) FROM accounts
