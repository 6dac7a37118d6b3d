SELECT * FROM {{reported_postings}} LEFT JOIN {{account_names}} USING (plan_to_nbr)
