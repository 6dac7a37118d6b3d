SELECT plan_to_nbr, lpad(plan_to_nbr, 10, '0') AS padded_nbr FROM ledger
