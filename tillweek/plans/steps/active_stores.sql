SELECT * FROM accounts WHERE COLUMNS(['plan_to_nm', 'sold_to_nm']) NOT ILIKE '%inactive%'
