-- One active name for each account with an eligible store.
SELECT plan_to_nbr, max(plan_to_nm) AS plan_to_nm
FROM {{eligible_accounts}}
WHERE plan_to_nm NOT ILIKE '%inactive%'
GROUP BY plan_to_nbr
