SELECT
    sold_to_nbr,
    plan_to_nm,
    if(starts_with(plan_to_nm, 'Q&V'), 'Q&V', upper(plan_to_nm)) AS reported_nm
FROM accounts
