"""The summary's joins, each applied in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.operators.joins import lookup_join
from tillweek.plans.steps.totals import current_weeks
from tillweek.plans.summary.accounts import get_account_names, eligible_accounts
from tillweek.plans.summary.enrichment import (
    attach_products,
    attach_routed_accounts,
    attach_stores,
    attach_week_end,
)
from tillweek.plans.summary.ledger import select_reported_postings
from tillweek.plans.summary.year_over_year import pos_year_over_year
from tillweek.sources.inputs import read_table, read_tables


def named_postings(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Join reported postings to eligible stores' account names, one row per posting and name."""
    ledger, accounts = read_tables(spark, data_dir, "ledger", "accounts")
    return lookup_join(
        select_reported_postings(ledger, rules),
        get_account_names(accounts, rules),
        "plan_to_nbr",
    )


def paired_weeks(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Match current and year-ago weekly sales, keeping unmatched rows from both sides."""
    return pos_year_over_year(spark, data_dir, rules).drop("avail")


def weeks_with_stores(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Current weeks with their store's labels. Unknown and ineligible stores drop out."""
    stores = eligible_accounts(spark, data_dir, rules)
    return attach_stores(current_weeks(spark, data_dir, rules), stores)


def weeks_with_routed_accounts(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Current weeks, those of routed retailers with the account found by their name."""
    accounts = read_table(spark, data_dir, "accounts")
    return attach_routed_accounts(
        current_weeks(spark, data_dir, rules), accounts, rules
    )


def weeks_with_products(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Join product attributes to current weekly sales; null for anything but finished goods."""
    products = read_table(spark, data_dir, "products")
    return attach_products(current_weeks(spark, data_dir, rules), products, rules)


def weeks_with_end_dates(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Join week-end dates to current weekly sales; null for malformed weeks."""
    calendar = read_table(spark, data_dir, "calendar")
    return attach_week_end(current_weeks(spark, data_dir, rules), calendar)
