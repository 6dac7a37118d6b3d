"""Timeliness, completeness and overlap checks for the point-of-sale feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.functions.amounts import sum_amounts, sum_amounts_or_zero, sum_or_zero
from tillweek.functions.columns import not_null
from tillweek.functions.fiscal import utc_date, weeks_after, weeks_before, weeks_between
from tillweek.operators.joins import prune_unknown_keys
from tillweek.operators.quantiles import histogram, percentile_of
from tillweek.plans.selections import select_calendar_sales
from tillweek.sources.inputs import read_table, read_tables
from tillweek.sources.scratch import stage

LATE_AFTER_DAYS = 7


def delay_days() -> Column:
    """Return the days from the sale date to the UTC load date, which may be negative."""
    return F.datediff(utc_date("load_ts"), "fisc_dt")


def measure_lateness(
    pos: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Compute exact load delay percentiles and late row count and value, per feed and retailer."""
    group_keys = ["src_nm", "retlr_nm"]
    dated_sales = pos.where(not_null("fisc_dt")).withColumn("delay", delay_days())
    delays = histogram(
        dated_sales, group_keys, "delay", sum_amounts("sale_val").alias("sale_val")
    )
    is_late = F.col("delay") > late_after_days
    return delays.groupBy(*group_keys).agg(
        F.sum("value_rows").alias("row_count"),
        percentile_of("delay", 50).alias("median_days"),
        percentile_of("delay", 95).alias("p95_days"),
        percentile_of("delay", 99).alias("p99_days"),
        F.max("delay").alias("max_days"),
        sum_or_zero(F.when(is_late, F.col("value_rows"))).alias("late_rows"),
        sum_amounts_or_zero(F.when(is_late, F.col("sale_val"))).alias("late_sale_val"),
    )


def find_reporting_gaps(pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find ranges of missing calendar weeks between two reported weeks, per feed and store."""
    series_keys = ["src_nm", "sold_to_nbr"]
    window = Window.partitionBy(*series_keys).orderBy("fisc_wk_end_dt")
    return (
        select_calendar_sales(pos, calendar, known=series_keys)
        .select(*series_keys, "fisc_wk_end_dt")
        .distinct()
        .withColumn("previous_dt", F.lag("fisc_wk_end_dt").over(window))
        .select(
            *series_keys,
            weeks_after("previous_dt", 1).alias("first_wk_end_dt"),
            weeks_before("fisc_wk_end_dt", 1).alias("last_wk_end_dt"),
            (weeks_between("previous_dt", "fisc_wk_end_dt") - 1).alias("missing_weeks"),
        )
        .where(F.col("missing_weeks") > 0)
    )


def find_feed_overlap(pos: DataFrame) -> DataFrame:
    """Count overlapping barcode-weeks and compare their sales values, per store and feed pair.

    Few stores have more than one feed, so a cheap first pass finds them before the fine-grained
    aggregation. Each (store, barcode, week) cell is summed per feed before feeds are paired.
    """
    cell_keys = ["sold_to_nbr", "gtin", "fisc_yr_wk"]
    sales = pos.where(not_null("src_nm", *cell_keys))
    feed_counts = sales.groupBy("sold_to_nbr").agg(
        F.count_distinct("src_nm").alias("feeds")
    )
    multi_feed_stores = stage(feed_counts.where(F.col("feeds") > 1))
    totals = (
        prune_unknown_keys(sales, multi_feed_stores, "sold_to_nbr")
        .groupBy(*cell_keys, "src_nm")
        .agg(sum_amounts_or_zero("sale_val").alias("sale_val"))
    )
    window = (
        Window.partitionBy(*cell_keys)
        .orderBy("src_nm")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_val = F.col("first.sale_val")
    second_val = F.col("sale_val")
    return (
        totals.withColumn(
            "earlier", F.collect_list(F.struct("src_nm", "sale_val")).over(window)
        )
        .withColumn("first", F.explode("earlier"))
        .groupBy(
            "sold_to_nbr",
            F.col("first.src_nm").alias("first_src_nm"),
            F.col("src_nm").alias("second_src_nm"),
        )
        .agg(
            F.count("*").alias("shared_cells"),
            F.count_if(first_val == second_val).alias("equal_cells"),
            sum_amounts_or_zero(first_val).alias("first_sale_val"),
            sum_amounts_or_zero(second_val).alias("second_sale_val"),
            sum_amounts_or_zero(F.abs(first_val - second_val)).alias("abs_diff_val"),
        )
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load delays per feed and retailer, to show when a week's sales are complete."""
    return measure_lateness(read_table(spark, data_dir, "pos"))


def store_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weeks in which a feed has no rows for a store that it covered before and after."""
    return find_reporting_gaps(*read_tables(spark, data_dir, "pos", "calendar"))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stores whose sales appear in two feeds and are double-counted in the summary."""
    return find_feed_overlap(read_table(spark, data_dir, "pos"))
