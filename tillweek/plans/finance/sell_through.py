"""Sell-through analysis and trade spend allocation from account ledgers and store sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.functions.amounts import (
    TOTAL_TYPE,
    sum_amounts_or_zero,
    kg_to_pounds,
    prorate,
)
from tillweek.functions.columns import not_null, fill_null, positive
from tillweek.functions.fiscal import key_year
from tillweek.operators.layout import union_with_missing_columns
from tillweek.operators.running import with_running_totals
from tillweek.plans.dimensions import with_account
from tillweek.plans.selections import select_calendar_sales, select_elapsed_postings
from tillweek.sources.inputs import read_tables

ACCOUNT_PERIOD_KEY = ("plan_to_nbr", "fisc_yr_pd")

_INPUTS = ("ledger", "pos", "accounts", "calendar")


def _sum_ledger_measure(ledger: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Sum a ledger measure per account and period."""
    postings = select_elapsed_postings(ledger).where(F.col("meas_nm") == measure)
    valid_postings = postings.where(not_null(*ACCOUNT_PERIOD_KEY))
    return valid_postings.groupBy(*ACCOUNT_PERIOD_KEY).agg(
        sum_amounts_or_zero("amount").alias(output_col)
    )


def _sum_sales_measure(
    pos: DataFrame, accounts: DataFrame, calendar: DataFrame, measure: str
) -> DataFrame:
    """Sum a sales measure per store and period, excluding stores without an account."""
    store_sales = (
        select_calendar_sales(pos, calendar, known=["sold_to_nbr"])
        .groupBy("sold_to_nbr", "fisc_yr_pd")
        .agg(sum_amounts_or_zero(measure).alias(measure))
    )
    return with_account(store_sales, accounts).where(not_null("plan_to_nbr"))


def compare_shipments(
    ledger: DataFrame, pos: DataFrame, accounts: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return pounds shipped and sold per account and period, with their year-to-date difference."""
    volume_dfs = [
        _sum_ledger_measure(ledger, "KILOS", "kilos"),
        _sum_sales_measure(pos, accounts, calendar, "sale_vol_lb_val"),
    ]
    ytd_window = Window.partitionBy("plan_to_nbr", key_year("fisc_yr_pd")).orderBy(
        "fisc_yr_pd"
    )
    surplus = F.col("shipped_lb") - F.col("sold_lb")
    return (
        union_with_missing_columns(volume_dfs)
        .groupBy(*ACCOUNT_PERIOD_KEY)
        .agg(
            F.round(kg_to_pounds(sum_amounts_or_zero("kilos")), 2)
            .cast(TOTAL_TYPE)
            .alias("shipped_lb"),
            sum_amounts_or_zero("sale_vol_lb_val").alias("sold_lb"),
        )
        .withColumn("stock_build_lb", F.sum(surplus).over(ytd_window).cast(TOTAL_TYPE))
    )


def allocate_trade_spend(
    ledger: DataFrame, pos: DataFrame, accounts: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Allocate each account's trade spend per period to its stores, pro rata by positive sales.

    Rounding is applied to cumulative rather than individual allocations, so they sum to the total
    to the cent. The spend is unioned with the store rows as an extra row per account and period.
    If there are no stores, that row is kept and carries the unallocated spend.
    """
    spend = _sum_ledger_measure(ledger, "TRADE", "spend").withColumn(
        "spend_rows", F.lit(1)
    )
    store_sales = _sum_sales_measure(
        pos.where(positive("sale_val")), accounts, calendar, "sale_val"
    )
    value_cols = ["sale_val", "spend", "spend_rows"]
    combined = union_with_missing_columns([store_sales, spend]).withColumns(
        {name: fill_null(name, 0) for name in value_cols}
    )
    running_totals = with_running_totals(
        combined, ACCOUNT_PERIOD_KEY, ["sold_to_nbr"], value_cols
    )

    is_store = not_null("sold_to_nbr")
    running_sales = F.col("running_sale_val")
    running_spend = prorate("group_spend", running_sales, "group_sale_val")
    preceding_spend = prorate(
        "group_spend", running_sales - F.col("sale_val"), "group_sale_val"
    )
    allocation = F.when(is_store, running_spend - preceding_spend).otherwise(
        F.col("group_spend")
    )
    return running_totals.where(
        positive("group_spend_rows") & (is_store | (F.col("group_rows") == 1))
    ).select(
        *ACCOUNT_PERIOD_KEY,
        "sold_to_nbr",
        "sale_val",
        allocation.cast(TOTAL_TYPE).alias("trade_val"),
    )


def shipments_versus_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's pounds shipped and sold in stores to show inventory buildup."""
    return compare_shipments(*read_tables(spark, data_dir, *_INPUTS))


def trade_spend_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate trade spend to each account's stores in proportion to sales, exact to the cent."""
    return allocate_trade_spend(*read_tables(spark, data_dir, *_INPUTS))
