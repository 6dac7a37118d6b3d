SELECT * EXCLUDE (restate_id, op_cd, issued_ts), restate_id, issued_ts
FROM {{winning_restatements}}
WHERE op_cd = 'U'
