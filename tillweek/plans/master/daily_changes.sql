-- The last usable change of each store and day.
SELECT *
FROM account_changes
WHERE sold_to_nbr IS NOT NULL AND eff_dt IS NOT NULL AND op_cd IN ('U', 'D')
QUALIFY change_id = max(change_id) OVER (PARTITION BY sold_to_nbr, eff_dt)
