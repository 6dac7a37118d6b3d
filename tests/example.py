"""A synthetic dataset small enough to compute the expected summary by hand."""

from tests.builders import (
    fiscal_calendar,
    make_dfs,
    make_posting,
    product,
    make_sale,
    make_store,
)
from tillweek.plans.summary.refresh import SummaryInputs

LEDGER = [
    make_posting(
        "100", "90", period=3
    ),  # in the current year, but not the current quarter
    make_posting("50", "40"),
    make_posting(
        "5", "4", plan_to_nbr="042", val_curr_cd="CAD"
    ),  # same account; no FX conversion
    make_posting("10", "8", meas_nm="KILOS"),
    make_posting("999", "999", period=6, ytd_ytg_cd="YTG"),  # period has not elapsed
    make_posting("7", "7", plan_to_nbr="88"),  # no eligible store
]

CUTOFF_SALE = make_sale(
    value=30, src_nm="pos_feed_b", retlr_nm="PENNY LANTERN", sold_to_nbr="ST2"
)
CURRENT_SALE = make_sale("2024-06-30", 20, 2, 1)
YEAR_AGO_SALE = make_sale(
    "2023-07-02", 15, 3, 2
)  # 364 days before the cutoff, so in both windows
OLDEST_SALE = make_sale("2022-04-17", 6)  # 805 days before the cutoff

POS = [
    CUTOFF_SALE,
    CURRENT_SALE,
    YEAR_AGO_SALE,
    OLDEST_SALE,
    make_sale("2024-07-07", 99),  # after the cutoff
    make_sale("2022-04-16", 77),  # one day outside the lookback window
    make_sale(
        "2024-05-26", 8, src_nm="pos_feed_c", gtin="G2"
    ),  # work-in-progress product
    make_sale("2024-06-30", 11, sold_to_nbr="ST3"),  # excluded channel
]

ACCOUNTS = [
    make_store("ST1", "0000000042"),
    make_store("ST2", "0000000077", plan_to_nm="PENNY LANTERN"),
    make_store(
        "ST3", "0000000088", plan_to_nm="Niche", hier_d_sales_mgmt_a_nm="Specialty"
    ),
]

PRODUCTS = [product("G1"), product("G2", "bars", comrcl_catg_cd="wip")]

TABLES = {
    "ledger": LEDGER,
    "pos": POS,
    "accounts": ACCOUNTS,
    "products": PRODUCTS,
    "calendar": fiscal_calendar(),
}


def make_example_inputs(spark, **overrides):
    """Build the example inputs, replacing any tables passed as keyword arguments."""
    return SummaryInputs(*make_dfs(spark, **TABLES | overrides))
