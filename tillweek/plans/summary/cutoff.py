"""Compute the reporting cutoff: the latest sale date that all required feeds have reached."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.columns import any_of, fill_null
from tillweek.functions.fiscal import date_literal
from tillweek.sources.inputs import read_table

FeedDates = Mapping[str, date | None]


def is_from_feed(feed: str) -> Column:
    """True for rows whose feed name contains ``feed`` as a literal, case-sensitive substring."""
    return F.col("src_nm").contains(feed)


def is_from_required_feed(rules: ReportingRules = DEFAULT_RULES) -> Column:
    """True for rows from the feeds that determine the cutoff."""
    return any_of(is_from_feed(feed) for feed in rules.required_feeds)


def last_date_of(feed: str) -> Column:
    """Return an aggregate expression for a feed's latest sale date (null if it has none)."""
    return F.max(F.when(is_from_feed(feed), F.col("fisc_dt")))


def find_feed_dates(pos: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> FeedDates:
    """Return the latest sale date per required feed, using a single scan of two columns."""
    latest_dates = pos.agg(
        *(last_date_of(feed) for feed in rules.required_feeds)
    ).first()
    return dict(zip(rules.required_feeds, latest_dates, strict=True))


def common_cutoff(feed_dates: FeedDates) -> date | None:
    """Return the earliest feed date, ignoring missing feeds, or None if all are missing."""
    return min(filter(None, feed_dates.values()), default=None)


def find_cutoff(pos: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> date | None:
    """Return the cutoff for ``pos`` as a constant, so downstream scans can prune files by date."""
    return common_cutoff(find_feed_dates(pos, rules))


def summarise_feeds(pos: DataFrame, rules: ReportingRules = DEFAULT_RULES) -> DataFrame:
    """Each feed's rows and date range, and how many of its rows lie after the cut-off."""
    cutoff = date_literal(find_cutoff(pos, rules))
    return pos.groupBy("src_nm").agg(
        fill_null(is_from_required_feed(rules), False).alias("is_required"),
        F.count("*").alias("row_count"),
        F.min("fisc_dt").alias("first_dt"),
        F.max("fisc_dt").alias("last_dt"),
        cutoff.alias("cutoff_dt"),
        F.count_if(F.col("fisc_dt") > cutoff).alias("held_back_rows"),
    )


def feed_cutoff_status(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Report each feed's freshness, the common cutoff and the number of rows it excludes."""
    return summarise_feeds(read_table(spark, data_dir, "pos"), rules)
