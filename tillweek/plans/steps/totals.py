"""The aggregations, reporting dates and unions used to build the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.operators.layout import union_all
from tillweek.plans.summary.accounts import get_account_names
from tillweek.plans.summary.cutoff import find_cutoff, last_date_of
from tillweek.plans.summary.ledger import (
    QUARTER_TO_DATE,
    YEAR_TO_DATE,
    get_closing_date,
    find_ledger_close,
    latest_elapsed_keys,
    select_reported_postings,
    sum_to_date,
    pivot_measures,
)
from tillweek.plans.summary.refresh import union_sections
from tillweek.plans.summary.sections import (
    section_sales_performance,
    section_sales_value,
)
from tillweek.plans.summary.year_over_year import YEAR_AGO_NAMES, aggregate_weekly_sales
from tillweek.sources.inputs import read_table, read_tables


def _union_timeframes(
    spark: SparkSession, data_dir: str, rules: ReportingRules, *timeframes: str
) -> DataFrame:
    ledger, accounts = read_tables(spark, data_dir, "ledger", "accounts")
    close = find_ledger_close(ledger, rules)
    return union_all(
        sum_to_date(ledger, accounts, close, rules, [name]) for name in timeframes
    )


def _last_feed_dates(
    spark: SparkSession, data_dir: str, rules: ReportingRules
) -> DataFrame:
    dates = F.array(*map(last_date_of, rules.required_feeds))
    return read_table(spark, data_dir, "pos").agg(dates.alias("last_dts"))


def account_period_measures(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Pivot the reported measures into columns for each account and period."""
    postings = select_reported_postings(read_table(spark, data_dir, "ledger"), rules)
    return pivot_measures(postings, ["plan_to_nbr", "fisc_yr_pd"])


def account_quarter_counts(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Count postings per zero-padded account number and quarter; '42' and '042' are one account."""
    postings = select_reported_postings(read_table(spark, data_dir, "ledger"), rules)
    return postings.groupBy("plan_to_nbr", "fisc_yr_qtr").agg(
        F.count("*").alias("row_count")
    )


def eligible_account_names(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct account numbers and names of eligible stores."""
    return get_account_names(read_table(spark, data_dir, "accounts"), rules)


def closing_quarter_totals(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return ledger totals for the closing quarter."""
    return _union_timeframes(spark, data_dir, rules, QUARTER_TO_DATE)


def closing_year_totals(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return ledger totals for the closing year."""
    return _union_timeframes(spark, data_dir, rules, YEAR_TO_DATE)


def closing_keys(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with the closing year, quarter and period; nulls if no period has elapsed."""
    postings = select_reported_postings(read_table(spark, data_dir, "ledger"), rules)
    return postings.agg(*latest_elapsed_keys())


def cutoff_date(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with the cut-off date; null if no required feed has reported."""
    dates = _last_feed_dates(spark, data_dir, rules)
    return dates.select(F.array_min("last_dts").alias("cutoff_dt"))


def current_weeks(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate weekly sales in the current window."""
    pos = read_table(spark, data_dir, "pos")
    return aggregate_weekly_sales(pos, find_cutoff(pos, rules), rules.current_window)


def year_ago_weeks(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate weekly sales in the year-ago window, keeping their original fiscal year."""
    pos = read_table(spark, data_dir, "pos")
    weekly_sales = aggregate_weekly_sales(
        pos, find_cutoff(pos, rules), rules.year_ago_window
    )
    return weekly_sales.withColumnsRenamed(YEAR_AGO_NAMES)


def closing_period_end(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with the end date of the ledger's closing period."""
    ledger, calendar = read_tables(spark, data_dir, "ledger", "calendar")
    return get_closing_date(calendar, find_ledger_close(ledger, rules))


def stacked_timeframes(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Union the quarter- and year-to-date totals. They overlap and must not be summed together."""
    return _union_timeframes(spark, data_dir, rules, QUARTER_TO_DATE, YEAR_TO_DATE)


def reached_feed_dates(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct latest dates of the required feeds; one row if they are in sync."""
    dates = _last_feed_dates(spark, data_dir, rules)
    return dates.select(F.explode(F.array_distinct("last_dts")).alias("last_dt"))


def padded_sections(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Union both sections into a common schema, filling each one's missing measures with 0."""
    return union_sections(
        section_sales_performance(spark, data_dir, rules),
        section_sales_value(spark, data_dir, rules),
    )
