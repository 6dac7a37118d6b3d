-- One account per store.
SELECT sold_to_nbr, min(plan_to_nbr) AS plan_to_nbr FROM accounts GROUP BY sold_to_nbr
