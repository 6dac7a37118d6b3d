SELECT *
FROM pos_restatements
WHERE op_cd IN ('U', 'D')
    AND COLUMNS(['src_nm', 'fisc_dt', 'retlr_nm', 'sold_to_nbr', 'gtin', 'gtin_type_cd'])
        IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY src_nm, fisc_dt, retlr_nm, sold_to_nbr, gtin, gtin_type_cd
    ORDER BY issued_ts DESC, restate_id DESC
)
