"""A year-over-year comparison that preserves totals, for reconciliation against the summary."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules, WeekWindow
from tillweek.functions.amounts import measure_sums
from tillweek.functions.fiscal import WEEKS_PER_YEAR, in_week_window, weeks_after
from tillweek.operators.grouping import aggregate_in_bounded_partitions
from tillweek.operators.layout import explode_by_conditions
from tillweek.operators.year_ago import split_by_year
from tillweek.plans.dimensions import with_week_of_date
from tillweek.plans.summary.cutoff import find_cutoff
from tillweek.plans.summary.sections import fill_null_sales
from tillweek.plans.summary.year_over_year import CURRENT, YOY_MEASURES, YEAR_AGO
from tillweek.sources.inputs import read_tables
from tillweek.sources.schemas import SALE_MEASURES


def compare_equal_windows(
    pos: DataFrame,
    calendar: DataFrame,
    cutoff: date | None,
    rules: ReportingRules = DEFAULT_RULES,
    series_keys: Sequence[str] = ("src_nm", "retlr_nm", "sold_to_nbr", "gtin"),
) -> DataFrame:
    """Compare weekly sales per series in the current window with the same days 52 weeks earlier.

    Weeks are derived from dates, and both years are aggregated together instead of joined, so
    53-week years, product types and null keys cannot drop or duplicate an amount.
    """
    window = rules.current_window
    year_ago_window = WeekWindow(
        window.oldest + WEEKS_PER_YEAR, window.newest + WEEKS_PER_YEAR
    )
    window_conditions = {
        CURRENT: in_week_window("fisc_dt", cutoff, window),
        YEAR_AGO: in_week_window("fisc_dt", cutoff, year_ago_window),
    }
    is_current = F.col("window_cd") == CURRENT
    week_offset = F.when(is_current, 0).otherwise(WEEKS_PER_YEAR)
    sales = explode_by_conditions(pos, "window_cd", window_conditions).withColumns(
        {
            "fisc_dt": weeks_after("fisc_dt", week_offset),
            **split_by_year(is_current, SALE_MEASURES),
        }
    )
    group_keys = [*series_keys, "fisc_wk_end_dt"]
    dated_sales = with_week_of_date(sales, calendar).select(*group_keys, *YOY_MEASURES)
    return fill_null_sales(
        aggregate_in_bounded_partitions(
            dated_sales, group_keys, measure_sums(*YOY_MEASURES)
        )
    )


def pos_year_over_year_balanced(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Report year-over-year weekly sales over equal windows, counting each amount exactly once."""
    pos, calendar = read_tables(spark, data_dir, "pos", "calendar")
    return compare_equal_windows(pos, calendar, find_cutoff(pos, rules), rules)
