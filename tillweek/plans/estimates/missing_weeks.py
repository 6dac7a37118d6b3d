"""Impute store sales for weeks missing from a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.functions.amounts import sum_amounts_or_zero, safe_divide
from tillweek.functions.columns import positive
from tillweek.functions.fiscal import weeks_after, weeks_between
from tillweek.operators.weekly_series import pause_after
from tillweek.plans.dimensions import join_calendar
from tillweek.plans.selections import select_calendar_sales
from tillweek.sources.inputs import read_tables
from tillweek.sources.scratch import stage


def estimate_missing_weeks(
    pos: DataFrame, calendar: DataFrame, min_consecutive_weeks: int = 4
) -> DataFrame:
    """Estimate the sales value of each missing week per feed and store.

    A gap is imputed only if it has ``min_consecutive_weeks`` consecutive reported weeks on both
    sides, since a store with intermittent sales may have sold nothing. ``relative_size`` is the
    ratio of the store's sales to the average reporting store's over those weeks. The estimate is
    that ratio times the missing week's average, which accounts for seasonality. The estimate is
    null for weeks in which no store reported.
    """
    series_key = ["src_nm", "sold_to_nbr"]
    week_col = "fisc_wk_end_dt"
    weekly_sales = stage(
        select_calendar_sales(pos, calendar, known=series_key)
        .groupBy(*series_key, week_col)
        .agg(sum_amounts_or_zero("sale_val").cast("double").alias("sale_val"))
    )
    weekly_averages = weekly_sales.groupBy(week_col).agg(
        F.avg("sale_val").alias("average_val")
    )

    series_window = Window.partitionBy(*series_key).orderBy(week_col)
    baseline_window = series_window.rowsBetween(
        1 - min_consecutive_weeks, min_consecutive_weeks
    )
    first_week = F.lag(week_col, min_consecutive_weeks - 1)
    last_week = F.lead(week_col, min_consecutive_weeks)
    span = (
        weeks_between(first_week.over(series_window), last_week.over(series_window)) + 1
    )
    relative_size = safe_divide(
        F.sum("sale_val").over(baseline_window),
        F.sum("average_val").over(baseline_window),
    )
    missing_weeks = (
        join_calendar(weekly_sales, weekly_averages, week_col)
        .withColumns(
            {
                "pause": pause_after(series_key),
                "span": span,
                "relative_size": relative_size,
            }
        )
        .where(
            positive("pause")
            & (F.col("span") == F.col("pause") + 2 * min_consecutive_weeks)
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), "pause")))
        .select(
            *series_key,
            weeks_after(week_col, F.col("step")).alias(week_col),
            "relative_size",
        )
    )
    estimate = (F.col("relative_size") * F.col("average_val")).alias("estimated_val")
    return join_calendar(missing_weeks, weekly_averages, week_col, "left").select(
        *missing_weeks.columns, estimate
    )


def missing_week_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales in missing weeks for stores that otherwise report consistently."""
    return estimate_missing_weeks(*read_tables(spark, data_dir, "pos", "calendar"))
