SELECT weeks.*, sold_to_nm, plan_to_nbr, plan_to_nm
FROM {{current_weeks}} AS weeks JOIN {{eligible_accounts}} USING (sold_to_nbr)
