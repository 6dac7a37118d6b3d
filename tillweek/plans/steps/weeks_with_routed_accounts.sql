SELECT weeks.*, plan_to_nbr AS routed_nbr
FROM {{current_weeks}} AS weeks
LEFT JOIN {{account_names}}
    ON plan_to_nm = retlr_nm AND plan_to_nm IN ('Q&V', 'PENNY LANTERN', 'TORVEK CLUB')
