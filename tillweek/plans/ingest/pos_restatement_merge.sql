WITH winners AS {{winning_restatements}}
SELECT * EXCLUDE (load_ts), NULL::BIGINT AS restate_id
FROM pos ANTI JOIN winners USING (src_nm, fisc_dt, retlr_nm, sold_to_nbr, gtin, gtin_type_cd)
UNION ALL BY NAME
SELECT * EXCLUDE (op_cd, issued_ts) FROM winners WHERE op_cd = 'U'
