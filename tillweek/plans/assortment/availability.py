"""Detect likely out-of-stock periods for products that normally sell steadily."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.functions.columns import positive
from tillweek.functions.fiscal import weeks_after, weeks_between
from tillweek.operators.joins import lookup_join
from tillweek.plans.selections import (
    LISTING_KEY,
    select_calendar_sales,
    sum_weekly_units,
)
from tillweek.sources.inputs import read_tables


def find_stock_gaps(
    pos: DataFrame,
    calendar: DataFrame,
    baseline_weeks: int = 4,
    min_base_qty: float = 3,
) -> DataFrame:
    """Find sales gaps per store and barcode after ``baseline_weeks`` consecutive selling weeks.

    Only weeks in which the store sold something else count as lost. The calendar's length bounds
    both the window for each store and barcode and each store's array of selling weeks.
    """
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("fisc_wk_end_dt")
    week = F.col("fisc_wk_end_dt")
    lookback = baseline_weeks - 1
    gaps = (
        sum_weekly_units(pos, calendar)
        .select(
            *LISTING_KEY,
            week,
            F.lead(week).over(listing_window).alias("back_dt"),
            F.lag(week, lookback).over(listing_window).alias("steady_dt"),
            F.avg("sale_qty")
            .over(listing_window.rowsBetween(-lookback, 0))
            .alias("base_qty"),
        )
        .withColumn("gap_weeks", weeks_between(week, "back_dt") - 1)
        .where(positive("gap_weeks") & (F.col("base_qty") >= min_base_qty))
        .where(weeks_between("steady_dt", week) == lookback)
    )
    store_weeks = (
        select_calendar_sales(pos, calendar, LISTING_KEY, above_zero=["sale_qty"])
        .select("sold_to_nbr", week)
        .distinct()
        .groupBy("sold_to_nbr")
        .agg(F.sort_array(F.collect_list(week)).alias("open_dts"))
    )
    last_sale_idx, next_sale_idx = (
        F.array_position("open_dts", day) for day in (week, F.col("back_dt"))
    )
    open_weeks = (next_sale_idx - last_sale_idx - 1).cast("int")
    return (
        lookup_join(gaps, store_weeks, "sold_to_nbr", "inner")
        .where(open_weeks > 0)
        .select(
            *LISTING_KEY,
            weeks_after(week, 1).alias("first_wk_end_dt"),
            "gap_weeks",
            open_weeks.alias("open_weeks"),
            "base_qty",
            (F.col("base_qty") * open_weeks).alias("lost_qty"),
        )
    )


def out_of_stock_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales gaps for steady sellers in open stores, with estimated lost units."""
    return find_stock_gaps(*read_tables(spark, data_dir, "pos", "calendar"))
