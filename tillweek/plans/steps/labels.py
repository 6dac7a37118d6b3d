"""The summary's labeling and classification steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.text import canonical_name
from tillweek.plans.summary.cutoff import find_cutoff
from tillweek.plans.summary.enrichment import route_accounts
from tillweek.plans.summary.ledger import with_commercial_category, with_period_keys
from tillweek.plans.summary.sections import add_sales_value_constants
from tillweek.plans.summary.year_over_year import YOY_MEASURES, pos_year_over_year
from tillweek.sources.inputs import read_table, read_tables


def postings_with_period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add quarter and period keys to every posting."""
    return with_period_keys(read_table(spark, data_dir, "ledger"))


def sales_with_section_tags(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Add the section name, timeframe and cut-off to every sale."""
    pos = read_table(spark, data_dir, "pos")
    return add_sales_value_constants(pos, find_cutoff(pos, rules))


def classified_postings(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Add the commercial category to every posting."""
    return with_commercial_category(read_table(spark, data_dir, "ledger"), rules)


def shown_account_names(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each store's account name and the canonical name used in the ledger section."""
    canonical = canonical_name("plan_to_nm", rules.merged_name_prefixes).alias(
        "reported_nm"
    )
    return read_table(spark, data_dir, "accounts").select(
        "sold_to_nbr", "plan_to_nm", canonical
    )


def week_availability(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Flag whether each store, barcode and week has current sales, year-ago sales or both."""
    return pos_year_over_year(spark, data_dir, rules).drop(*YOY_MEASURES)


def credited_accounts(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Map each retailer and eligible store with sales to the account they are attributed to."""
    pos, accounts = read_tables(spark, data_dir, "pos", "accounts")
    return route_accounts(
        pos.select("retlr_nm", "sold_to_nbr").distinct(), accounts, rules
    )
