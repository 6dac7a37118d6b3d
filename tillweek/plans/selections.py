"""Shared input filters and aggregations for the analytical reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillweek.functions.amounts import amount_or_zero, measure_sums
from tillweek.functions.columns import not_null, positive
from tillweek.functions.text import normalize_account_number
from tillweek.operators.joins import filter_known_keys
from tillweek.plans.dimensions import with_stated_week
from tillweek.plans.summary.ledger import is_elapsed, with_period_keys

# Composite key for a listing: one barcode in one store.
LISTING_KEY = ("sold_to_nbr", "gtin")


def select_calendar_sales(
    pos: DataFrame,
    calendar: DataFrame,
    known: Sequence[str] = (),
    above_zero: Sequence[str] = (),
) -> DataFrame:
    """Select sales whose reported week is in the calendar, adding its period and end date.

    The ``known`` columns must not be null, and the ``above_zero`` columns must be positive.
    """
    return with_stated_week(
        pos.where(not_null(*known) & positive(*above_zero)), calendar
    )


def select_priced_sales(
    pos: DataFrame, calendar: DataFrame, known: Sequence[str]
) -> DataFrame:
    """Apply ``select_calendar_sales``, requiring positive value and quantity (no returns)."""
    return select_calendar_sales(
        pos, calendar, known, above_zero=["sale_val", "sale_qty"]
    )


def sum_priced_sales(
    pos: DataFrame, calendar: DataFrame, keys: Sequence[str], per: str
) -> DataFrame:
    """Sum value and quantity of priced sales by non-null ``keys`` and calendar column ``per``."""
    agg_exprs = measure_sums("sale_val", "sale_qty")
    return select_priced_sales(pos, calendar, keys).groupBy(*keys, per).agg(*agg_exprs)


def sum_weekly_units(pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum units sold per store, barcode and week-end date, excluding returns."""
    sales = select_calendar_sales(pos, calendar, LISTING_KEY, above_zero=["sale_qty"])
    return sales.groupBy(*LISTING_KEY, "fisc_wk_end_dt").agg(
        F.sum("sale_qty").alias("sale_qty")
    )


def filter_known_listings(
    df: DataFrame, accounts: DataFrame, products: DataFrame
) -> DataFrame:
    """Keep rows whose store and barcode exist in master data. Cheapest after aggregation."""
    return filter_known_keys(
        filter_known_keys(df, products, "gtin"), accounts, "sold_to_nbr"
    )


def select_elapsed_postings(ledger: DataFrame) -> DataFrame:
    """Select elapsed postings in all business units, with decimal ``amount`` and ``yr_ago_amount``.

    Unlike the summary, the analytical reports treat an unparseable amount as 0.
    """
    return with_period_keys(ledger.where(is_elapsed())).withColumns(
        {
            "plan_to_nbr": normalize_account_number("plan_to_nbr"),
            "amount": amount_or_zero("actl_meas_val"),
            "yr_ago_amount": amount_or_zero("actl_yr_ago_meas_val"),
        }
    )
