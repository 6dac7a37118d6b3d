SELECT plan_to_nbr, plan_to_nm FROM {{eligible_accounts}} GROUP BY ALL
