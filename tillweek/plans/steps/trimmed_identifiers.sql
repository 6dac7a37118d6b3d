SELECT sold_to_nbr, tdlinx_nbr, trim(tdlinx_nbr, ' ') AS trimmed_nbr FROM accounts
