"""Profile sales in a single column-pruned scan to plan the year-over-year comparison."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.columns import any_of, not_null, fill_null
from tillweek.functions.fiscal import in_week_window, week_number, week_year
from tillweek.operators.hot_keys import (
    NUM_BANDS,
    MAX_ROWS_PER_KEY,
    BandedPartitioner,
    KeyPartitioner,
    in_skewed_bucket,
    key_bucket,
)
from tillweek.operators.sizing import estimate_num_partitions, usual_tasks
from tillweek.plans.summary.cutoff import common_cutoff, last_date_of
from tillweek.session import get_shuffle_partitions

STORE_PARTITIONER = KeyPartitioner("sold_to_nbr")


class InvalidYearError(ValueError):
    """Raised when an in-scope sale has a fiscal week that does not start with a year."""


class SalesPlan(NamedTuple):
    """The reporting cutoff date and partitioning strategy for sales."""

    cutoff: date | None
    placement: KeyPartitioner


def has_invalid_year() -> Column:
    """True for sales whose fiscal week is non-null but does not start with an integer year."""
    year = week_year("fisc_yr_wk")
    return not_null(year) & year.try_cast("int").isNull()


def in_either_window(
    cutoff: date | None, rules: ReportingRules = DEFAULT_RULES
) -> Column:
    """True for sales in the current window, the year-ago window or both."""
    windows = (rules.current_window, rules.year_ago_window)
    return any_of(in_week_window("fisc_dt", cutoff, window) for window in windows)


def validate_years(sales: DataFrame) -> None:
    """Raise ``InvalidYearError`` if any sale has an invalid fiscal year."""
    if (
        invalid := sales.where(has_invalid_year())
        .select("fisc_yr_wk", "fisc_dt")
        .first()
    ):
        raise InvalidYearError(
            f"Expected a fiscal year in week '{invalid.fisc_yr_wk}' of a sale on {invalid.fisc_dt}"
        )


def plan_sales(
    pos: DataFrame, cutoff: date | None = None, rules: ReportingRules = DEFAULT_RULES
) -> SalesPlan:
    """Compute the cutoff if none is given, detect skewed store keys and choose a partitioner.

    Inputs too large for the session's usual task count get more partitions, banded by week number.

    Raises:
        InvalidYearError: If any sale in either window has an invalid year, even one that a report
            filters out. This keeps failures independent of which rows the query plan skips.
    """
    store_key = [STORE_PARTITIONER.key]
    feeds = rules.required_feeds
    agg_exprs = [
        F.count("*"),
        F.bool_or(has_invalid_year()),
        F.array(*map(last_date_of, feeds)),
    ]
    band = fill_null(
        F.pmod(week_number("fisc_yr_wk").try_cast("int"), F.lit(NUM_BANDS)), 0
    )
    band_counts = F.array(
        *(F.count_if(F.col("band") == band_id) for band_id in range(NUM_BANDS))
    )
    bucket_stats = (
        pos.withColumn("band", band)
        .groupBy(key_bucket(store_key))
        .agg(*agg_exprs, band_counts)
    )
    buckets = bucket_stats.toDF(
        "number", "rows", "is_suspect", "last_dates", "band_rows"
    ).collect()
    feed_dates = {
        feed: max(
            filter(None, (bucket.last_dates[index] for bucket in buckets)), default=None
        )
        for index, feed in enumerate(feeds)
    }
    cutoff = cutoff or common_cutoff(feed_dates)
    if any(bucket.is_suspect for bucket in buckets):
        validate_years(pos.where(in_either_window(cutoff, rules)))
    spark = pos.sparkSession
    counts = {bucket.number: bucket.rows for bucket in buckets}
    num_partitions = estimate_num_partitions(spark, sum(counts.values()))
    skew_threshold = max(
        sum(counts.values()) // max(get_shuffle_partitions(spark), num_partitions),
        MAX_ROWS_PER_KEY,
    )
    is_skewed = in_skewed_bucket(store_key, counts, skew_threshold)
    if num_partitions <= usual_tasks(spark):
        return SalesPlan(cutoff, KeyPartitioner(STORE_PARTITIONER.key, is_skewed))
    partitions_per_band = estimate_num_partitions(
        spark, max(map(sum, zip(*(bucket.band_rows for bucket in buckets))))
    )
    return SalesPlan(
        cutoff,
        BandedPartitioner(
            STORE_PARTITIONER.key, is_skewed, band=band, width=partitions_per_band
        ),
    )
