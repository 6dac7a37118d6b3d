"""Anomaly detection on weekly row counts per feed and retailer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.columns import first_matching_label
from tillweek.functions.fiscal import date_literal, week_index, weeks_between
from tillweek.operators.quantiles import lower_median
from tillweek.operators.weekly_series import add_silent_weeks, pause_after
from tillweek.plans.selections import select_calendar_sales
from tillweek.plans.summary.cutoff import find_cutoff
from tillweek.sources.inputs import read_tables


def find_volume_alerts(
    pos: DataFrame,
    calendar: DataFrame,
    cutoff: date | None,
    history_weeks: int = 8,
    tolerance_percent: int = 50,
    min_deviations: float = 2.1,
) -> DataFrame:
    """Find weeks up to the cut-off whose row count deviates from baseline beyond the tolerance.

    Such weeks suggest a missing, partial or duplicate delivery. The baseline is the median of the
    preceding ``history_weeks``, counting empty weeks as 0. A count's standard deviation is roughly
    its square root, so the difference must also exceed ``min_deviations`` standard deviations.
    This removes the need for a minimum retailer size.

    Gaps are evaluated cumulatively: ``expected_rows`` is the weekly mean before the gap times the
    weeks since the last delivery. A large retailer is therefore flagged 'missing' immediately and
    a small one after several weeks, and both stay flagged until they report again.
    """
    series_keys = ["src_nm", "retlr_nm"]
    week = F.col("fisc_wk_end_dt")
    end_date = date_literal(cutoff)
    window = Window.partitionBy(*series_keys).orderBy(week_index(week))
    gap_weeks = F.coalesce(pause_after(series_keys), weeks_between(week, end_date))
    actual = F.col("row_count")
    expected = F.col("expected_rows")
    recent_mean = (
        F.sum(actual).over(window.rangeBetween(1 - history_weeks, 0)) / history_weeks
    )
    weekly_counts = (
        select_calendar_sales(pos, calendar.where(week <= end_date), known=series_keys)
        .groupBy(*series_keys, week)
        .agg(F.count("*").alias("row_count"))
        .withColumns({"recent_mean": recent_mean, "last_report": week})
    )
    history = F.collect_list(actual).over(window.rowsBetween(-history_weeks, -1))
    expected_in_gap = F.col("recent_mean") * weeks_between("last_report", week)
    difference = F.abs(actual - expected)
    variance = (expected + F.greatest(actual, expected)) / 2
    alert = first_matching_label(
        [("missing", actual == 0), ("low", actual < expected)], otherwise="high"
    )
    return (
        add_silent_weeks(weekly_counts, gap_weeks, row_count=0)
        .withColumn(
            "usual_rows",
            F.when(F.size(history) == history_weeks, lower_median(history)),
        )
        .withColumn(
            "expected_rows",
            F.when(actual == 0, expected_in_gap).otherwise(F.col("usual_rows")),
        )
        .where(difference * 100 > expected * tolerance_percent)
        .where(difference > min_deviations * F.sqrt(variance))
        .select(
            *series_keys, week, actual, "usual_rows", expected, alert.alias("alert_cd")
        )
    )


def feed_volume_alerts(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Report weeks with a likely missing, partial or duplicate delivery, per feed and retailer."""
    pos, calendar = read_tables(spark, data_dir, "pos", "calendar")
    return find_volume_alerts(pos, calendar, find_cutoff(pos, rules))
