"""Net sales concentration and ABC classification of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.amounts import sum_amounts_or_zero, safe_divide
from tillweek.functions.columns import first_matching_label, not_null, positive
from tillweek.operators.running import with_running_totals
from tillweek.plans.selections import select_elapsed_postings
from tillweek.sources.inputs import read_table

# An account gets the first class whose threshold exceeds the cumulative sales percentage of all
# higher-ranked accounts.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def rank_accounts(ledger: DataFrame) -> DataFrame:
    """Rank accounts with positive net sales within each year. Currencies are not converted."""
    yearly_sales = (
        select_elapsed_postings(ledger)
        .where((F.col("meas_nm") == "NET SALES") & not_null("fisc_yr", "plan_to_nbr"))
        .groupBy("fisc_yr", "plan_to_nbr")
        .agg(sum_amounts_or_zero("amount").alias("net_sales"))
        .where(positive("net_sales"))
    )
    sort_order = [F.desc("net_sales"), "plan_to_nbr"]
    ranked = with_running_totals(yearly_sales, ["fisc_yr"], sort_order, ["net_sales"])
    preceding_sales = F.col("running_net_sales") - F.col("net_sales")
    total_sales = F.col("group_net_sales")
    class_conditions = (
        (name, preceding_sales * 100 < total_sales * threshold)
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    )
    return ranked.select(
        *yearly_sales.columns,
        F.col("position").alias("sales_rank"),
        safe_divide("running_net_sales", total_sales).alias("cumulative_share"),
        first_matching_label(class_conditions, otherwise=DEFAULT_ABC_CLASS).alias(
            "abc_class"
        ),
    )


def account_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by yearly net sales and classify them as A, B or C by cumulative share."""
    return rank_accounts(read_table(spark, data_dir, "ledger"))
