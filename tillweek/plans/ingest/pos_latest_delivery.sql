SELECT DISTINCT *, count(DISTINCT load_ts) OVER record AS delivery_count
FROM pos
WINDOW record AS (PARTITION BY src_nm, fisc_dt, retlr_nm, sold_to_nbr, gtin, gtin_type_cd)
QUALIFY load_ts = max(load_ts) OVER record
