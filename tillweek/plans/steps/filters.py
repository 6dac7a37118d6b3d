"""The summary's filters, each applied in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.fiscal import in_week_window
from tillweek.plans.summary.accounts import (
    has_allowed_channel,
    has_identifier,
    is_active,
)
from tillweek.plans.summary.cutoff import find_cutoff, is_from_required_feed
from tillweek.plans.summary.ledger import (
    is_elapsed,
    is_reported_unit,
    select_reported_postings,
)
from tillweek.plans.summary.refresh import has_account
from tillweek.plans.summary.sections import section_sales_value
from tillweek.sources.inputs import read_table


def filter_latest_elapsed(postings: DataFrame, key: str) -> DataFrame:
    """Filter to elapsed postings, then keep those with the maximum ``key``; none if all null."""
    elapsed = postings.where(is_elapsed())
    return elapsed.where(F.col(key) == elapsed.agg(F.max(key)).scalar())


def reported_unit_postings(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return postings for the reported business units."""
    return read_table(spark, data_dir, "ledger").where(is_reported_unit(rules))


def identified_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores whose external identifier is not null, empty or all spaces."""
    return read_table(spark, data_dir, "accounts").where(has_identifier())


def allowed_channel_stores(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return stores with a channel that is not excluded (case-insensitive)."""
    return read_table(spark, data_dir, "accounts").where(has_allowed_channel(rules))


def ended_period_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings for elapsed periods."""
    return read_table(spark, data_dir, "ledger").where(is_elapsed())


def closing_quarter_postings(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the postings used for the quarter-to-date totals."""
    postings = select_reported_postings(read_table(spark, data_dir, "ledger"), rules)
    return filter_latest_elapsed(postings, "fisc_yr_qtr")


def required_feed_sales(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return sales from the feeds that determine the cut-off."""
    return read_table(spark, data_dir, "pos").where(is_from_required_feed(rules))


def current_window_sales(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return sales dated in the current window."""
    pos = read_table(spark, data_dir, "pos")
    return pos.where(
        in_week_window("fisc_dt", find_cutoff(pos, rules), rules.current_window)
    )


def year_ago_window_sales(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return sales dated in the year-ago window."""
    pos = read_table(spark, data_dir, "pos")
    return pos.where(
        in_week_window("fisc_dt", find_cutoff(pos, rules), rules.year_ago_window)
    )


def active_stores(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return stores whose store and account names are both present and not marked inactive."""
    accounts = read_table(spark, data_dir, "accounts")
    return accounts.where(is_active("plan_to_nm", "sold_to_nm", rules=rules))


def sales_rows_with_account(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return point-of-sale section rows with an account number, which publishing requires."""
    return section_sales_value(spark, data_dir, rules).where(has_account())
