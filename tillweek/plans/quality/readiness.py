"""Preflight checks for problems that would fail or distort a summary refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.columns import first_matching_label
from tillweek.operators.joins import flag_known_keys
from tillweek.operators.layout import union_all
from tillweek.plans.dimensions import with_stated_week
from tillweek.plans.summary.accounts import get_account_names
from tillweek.plans.summary.cutoff import common_cutoff, find_feed_dates
from tillweek.plans.summary.enrichment import select_finished_products
from tillweek.plans.summary.ledger import (
    has_invalid_amount,
    is_counted_measure,
    is_elapsed,
    select_reported_postings,
)
from tillweek.plans.summary.outline import has_invalid_year, in_either_window
from tillweek.plans.summary.refresh import SummaryInputs
from tillweek.plans.summary.sections import filter_reported_stores

# Any of these can fail a refresh or make it publish sales with a cut-off that ignores a feed.
BLOCKING_CHECKS = ("absent_feeds", "unreadable_years", "unreadable_amounts")


def _aggregate_to_rows(df: DataFrame, **counts: Column) -> DataFrame:
    """Compute the named aggregates in a single pass over ``df`` and unpivot them into rows."""
    totals = df.agg(*(count.cast("long").alias(name) for name, count in counts.items()))
    return totals.unpivot([], list(counts), "check_nm", "problem_count")


def _check_sales(
    pos: DataFrame, calendar: DataFrame, rules: ReportingRules
) -> DataFrame:
    feed_dates = find_feed_dates(pos, rules)
    is_reported = in_either_window(common_cutoff(feed_dates), rules)
    return _aggregate_to_rows(
        with_stated_week(pos.where(is_reported), calendar, "left"),
        absent_feeds=F.lit(list(feed_dates.values()).count(None)),
        unreadable_years=F.count_if(has_invalid_year()),
        sales_outside_calendar=F.count_if(F.isnull("fisc_wk_end_dt")),
    )


def _check_ledger(
    ledger: DataFrame, calendar: DataFrame, rules: ReportingRules
) -> DataFrame:
    return _aggregate_to_rows(
        flag_known_keys(
            select_reported_postings(ledger, rules),
            calendar,
            "fisc_yr_pd",
            flag="is_dated",
        ),
        unreadable_amounts=F.count_if(is_counted_measure() & has_invalid_amount()),
        postings_outside_calendar=F.count_if(is_elapsed() & ~F.col("is_dated")),
    )


def _count_duplicates(key: str) -> Column:
    """Return an aggregate that counts duplicate rows, excluding the first row of each key."""
    return F.count(key) - F.count_distinct(key)


def check_readiness(
    inputs: SummaryInputs, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each check's failing feed or row count and status: 'ok', 'warning' or 'blocking'.

    Rows outside the calendar get a null date, and duplicate master rows cause join fan-out.
    """
    ledger, pos, accounts, products, calendar = inputs
    checks = [
        _check_sales(pos, calendar, rules),
        _check_ledger(ledger, calendar, rules),
        _aggregate_to_rows(
            filter_reported_stores(accounts, rules),
            repeated_stores=_count_duplicates("sold_to_nbr"),
        ),
        _aggregate_to_rows(
            get_account_names(accounts, rules),
            extra_account_names=_count_duplicates("plan_to_nbr"),
        ),
        _aggregate_to_rows(
            select_finished_products(products, rules),
            repeated_products=_count_duplicates("gtin"),
        ),
    ]
    statuses = [
        ("ok", F.col("problem_count") == 0),
        ("blocking", F.col("check_nm").isin(*BLOCKING_CHECKS)),
    ]
    return union_all(checks).withColumn(
        "status_cd", first_matching_label(statuses, otherwise="warning")
    )


def refresh_readiness(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Report the result of each readiness check on the inputs, without building the summary."""
    return check_readiness(SummaryInputs.read(spark, data_dir), rules)
