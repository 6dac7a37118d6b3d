"""Schemas for the input tables and the summary. All columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillweek.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_SALE_FIELDS = (
    _fields(StringType(), "src_nm")
    + _fields(DateType(), "fisc_dt")
    + _fields(
        StringType(), "fisc_yr_wk", "retlr_nm", "sold_to_nbr", "gtin", "gtin_type_cd"
    )
    + _fields(AMOUNT_TYPE, "sale_val")
    + _fields(LongType(), "sale_qty")
    + _fields(AMOUNT_TYPE, "sale_vol_lb_val")
)

# The columns of a sale record, followed by its business key, measures and dimensions.
SALE_COLUMNS = tuple(field.name for field in _SALE_FIELDS)
SALE_KEY = ("src_nm", "fisc_dt", "retlr_nm", "sold_to_nbr", "gtin", "gtin_type_cd")
SALE_MEASURES = ("sale_val", "sale_qty", "sale_vol_lb_val")
SALE_DIMENSIONS = tuple(name for name in SALE_COLUMNS if name not in SALE_MEASURES)

STORE_COLUMNS = (
    "sold_to_nbr",
    "sold_to_nm",
    "plan_to_nbr",
    "plan_to_nm",
    "tdlinx_nbr",
    "hier_d_sales_mgmt_a_nm",
)
LEDGER_AMOUNTS = ("actl_meas_val", "actl_yr_ago_meas_val")
PRODUCT_ATTRIBUTES = ("catg_nm", "dp_bu_cd", "comrcl_catg_cd")
AUDIT_COLUMNS = ("audit_dprct_ts", "audit_upld_ts", "audit_cre_ts", "audit_updt_ts")

INPUT_SCHEMAS = {
    "ledger": StructType(
        _fields(StringType(), "plan_to_nbr")
        + _fields(IntegerType(), "fisc_yr", "fisc_qtr", "fisc_pd")
        + _fields(StringType(), "catg_nm", "dp_bu_cd", "val_curr_cd", "ytd_ytg_cd")
        + _fields(StringType(), "meas_nm", "src_nm", *LEDGER_AMOUNTS)
    ),
    "pos": StructType(_SALE_FIELDS + _fields(TimestampType(), "load_ts")),
    "accounts": StructType(_fields(StringType(), *STORE_COLUMNS)),
    "products": StructType(
        _fields(StringType(), "gtin", *PRODUCT_ATTRIBUTES, "repl_gtin")
    ),
    "calendar": StructType(
        _fields(StringType(), "fisc_yr_wk")
        + _fields(IntegerType(), "fisc_yr_pd")
        + _fields(DateType(), "fisc_wk_end_dt")
    ),
    "pos_restatements": StructType(
        _fields(LongType(), "restate_id")
        + _fields(StringType(), "op_cd")
        + _SALE_FIELDS
        + _fields(TimestampType(), "issued_ts")
    ),
    "account_changes": StructType(
        _fields(LongType(), "change_id")
        + _fields(StringType(), "op_cd", *STORE_COLUMNS)
        + _fields(DateType(), "eff_dt")
        + _fields(TimestampType(), "load_ts")
    ),
    "pos_feed_lines": StructType(
        _fields(LongType(), "line_id")
        + _fields(StringType(), "file_nm")
        + _fields(IntegerType(), "line_nbr")
        + _fields(StringType(), "line_txt")
    ),
}

# The summary does not use these columns, so its inputs may omit them.
OPTIONAL_COLUMNS = {"pos": ("load_ts",), "products": ("repl_gtin",)}

SUMMARY_SCHEMA = StructType(
    _fields(StringType(), "sectn_nm", "tmfrm_cd")
    + _fields(DateType(), "fisc_wk_end_dt", "latst_data_avail_dt")
    + _fields(StringType(), "sold_to_nm", "sold_to_nbr", "plan_to_nm", "plan_to_nbr")
    + _fields(StringType(), *PRODUCT_ATTRIBUTES)
    + _fields(
        DoubleType(), "actl_nsv", "yr_ago_actl_nsv", "actl_gsv", "yr_ago_actl_gsv"
    )
    + _fields(DoubleType(), "actl_net_kg_val", "yr_ago_actl_net_kg_val")
    + _fields(DoubleType(), "actl_net_lb_val", "yr_ago_actl_net_lb_val")
    + _fields(DoubleType(), "actl_gross_prft_val", "yr_ago_actl_gross_prft_val")
    + _fields(DoubleType(), "actl_trade_val", "yr_ago_trade_val")
    + _fields(TOTAL_TYPE, "sale_val", "yr_ago_sale_val")
    + _fields(LongType(), "sale_qty", "yr_ago_sale_qty")
    + _fields(TOTAL_TYPE, "sale_vol_lb_val", "yr_ago_sale_vol_lb_val")
    + _fields(StringType(), "src_nm", "hash_key")
    + _fields(TimestampType(), *AUDIT_COLUMNS)
)
