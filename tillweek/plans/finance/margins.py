"""Gross-to-net sales and margin metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.amounts import sum_amounts_or_zero, kg_to_pounds, safe_divide
from tillweek.plans.selections import select_elapsed_postings
from tillweek.sources.inputs import read_table

# Maps each output column to the ledger measure it sums.
MARGIN_MEASURES = {
    "gross_sales": "GROSS SALES",
    "trade_spend": "TRADE",
    "net_sales": "NET SALES",
    "gross_profit": "GROSS PROFIT 2",
    "kilos": "KILOS",
}


def sum_measures(postings: DataFrame, *keys: str) -> DataFrame:
    """Pivot ``postings`` into one total per ``MARGIN_MEASURES`` entry, grouped by ``keys``.

    Expects the output of ``select_elapsed_postings``.
    """
    return postings.groupBy(*keys).agg(
        *(
            sum_amounts_or_zero(
                F.when(F.col("meas_nm") == measure, F.col("amount"))
            ).alias(name)
            for name, measure in MARGIN_MEASURES.items()
        )
    )


def compute_margins(ledger: DataFrame) -> DataFrame:
    """Compute measure totals and margin ratios per account, category, currency and quarter."""
    keys = ["plan_to_nbr", "catg_nm", "val_curr_cd", "fisc_yr", "fisc_qtr"]
    return sum_measures(select_elapsed_postings(ledger), *keys).withColumns(
        {
            "trade_rate": safe_divide("trade_spend", "gross_sales"),
            "margin_rate": safe_divide("gross_profit", "net_sales"),
            "net_price_per_lb": safe_divide("net_sales", kg_to_pounds("kilos")),
        }
    )


def gross_to_net_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade rate, gross margin and net price per pound by account, category and quarter."""
    return compute_margins(read_table(spark, data_dir, "ledger"))
