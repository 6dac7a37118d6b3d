WITH winners AS (
    FROM {{daily_changes}} QUALIFY eff_dt = max(eff_dt) OVER (PARTITION BY sold_to_nbr)
)
SELECT *, NULL::BIGINT AS change_id FROM accounts ANTI JOIN winners USING (sold_to_nbr)
UNION ALL BY NAME
SELECT * EXCLUDE (op_cd, eff_dt, load_ts) FROM winners WHERE op_cd = 'U'
