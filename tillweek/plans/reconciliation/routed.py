"""Sales of the routed retailers, which the summary leaves out for want of a store name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.amounts import measure_sums
from tillweek.functions.columns import fill_null
from tillweek.operators.joins import lookup_join
from tillweek.operators.year_ago import with_year_ago
from tillweek.plans.dimensions import with_stated_week
from tillweek.plans.summary.accounts import is_eligible
from tillweek.plans.summary.sections import fill_null_sales
from tillweek.plans.summary.year_over_year import YOY_MEASURES
from tillweek.sources.inputs import read_tables
from tillweek.sources.schemas import SALE_MEASURES


def get_routed_account_numbers(
    accounts: DataFrame, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Each routed retailer with ``routed_nbr``, the lowest eligible account of exactly its name."""
    is_routed = F.col("plan_to_nm").isin(*rules.routed_retailers)
    return (
        accounts.where(is_eligible(rules) & is_routed & (F.col("plan_to_nbr") != ""))
        .groupBy(F.col("plan_to_nm").alias("retlr_nm"))
        .agg(F.min("plan_to_nbr").alias("routed_nbr"))
    )


def sum_routed_sales(
    pos: DataFrame,
    accounts: DataFrame,
    calendar: DataFrame,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Sales per routed retailer, feed and week, beside the same week number a year earlier.

    Stores need not be known, and a retailer without an account gets the number ''.
    """
    series_keys = ["retlr_nm", "src_nm"]
    weekly_sales = (
        with_stated_week(
            pos.where(F.col("retlr_nm").isin(*rules.routed_retailers)), calendar
        )
        .groupBy(*series_keys, "fisc_yr_wk", "fisc_wk_end_dt")
        .agg(*measure_sums(*SALE_MEASURES))
    )
    yoy = with_year_ago(
        weekly_sales, series_keys, F.col("fisc_yr_wk").try_cast("int"), SALE_MEASURES
    )
    account_numbers = get_routed_account_numbers(accounts, rules)
    return lookup_join(fill_null_sales(yoy), account_numbers, "retlr_nm").select(
        *series_keys,
        "fisc_yr_wk",
        "fisc_wk_end_dt",
        fill_null("routed_nbr", "").alias("plan_to_nbr"),
        *YOY_MEASURES,
    )


def routed_retailer_sales(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Weekly account-level sales of the routed retailers, which the summary does not show."""
    return sum_routed_sales(
        *read_tables(spark, data_dir, "pos", "accounts", "calendar"), rules
    )
