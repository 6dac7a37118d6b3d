"""Store sales up to the cut-off, compared with the same weekdays a year earlier."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.amounts import (
    TOTAL_TYPE,
    sum_amounts_or_zero,
    measure_sums,
    sum_or_zero,
)
from tillweek.functions.columns import not_null
from tillweek.functions.fiscal import (
    DAYS_PER_QUARTER,
    DAYS_PER_WEEK,
    KEY_YEAR_STEP,
    PERIODS_PER_QUARTER,
    PERIODS_PER_YEAR,
    date_literal,
    in_last_days,
)
from tillweek.plans.dimensions import with_category
from tillweek.plans.summary.cutoff import find_cutoff
from tillweek.sources.inputs import read_table, read_tables

# Length of each timeframe in fiscal periods.
TIMEFRAME_PERIODS = {"PTD": 1, "QTD": PERIODS_PER_QUARTER, "YTD": PERIODS_PER_YEAR}


def days_to_date(calendar: DataFrame, cutoff: date | None) -> dict[str, int]:
    """Count days per timeframe up to and including the cut-off; 0 if it is outside the calendar."""
    has_started = F.datediff("fisc_wk_end_dt", date_literal(cutoff)) < DAYS_PER_WEEK
    weeks = sorted(
        calendar.where(has_started).select("fisc_wk_end_dt", "fisc_yr_pd").collect()
    )
    if not weeks or weeks[-1].fisc_wk_end_dt < cutoff:
        return dict.fromkeys(TIMEFRAME_PERIODS, 0)
    current_period = weeks[-1].fisc_yr_pd
    day_counts = {}
    for timeframe, num_periods in TIMEFRAME_PERIODS.items():
        first_period = (
            current_period - (current_period % KEY_YEAR_STEP - 1) % num_periods
        )
        first_week_end = next(
            week_end for week_end, period in weeks if period >= first_period
        )
        day_counts[timeframe] = (cutoff - first_week_end).days + DAYS_PER_WEEK
    return day_counts


def _current_and_year_ago_filters(
    cutoff: date | None, days: Column | int
) -> tuple[Column, Column]:
    """Return filters for the last ``days`` days up to the cut-off and the year-ago equivalent."""
    is_current = in_last_days("fisc_dt", cutoff, days)
    return is_current, in_last_days("fisc_dt", cutoff, days, years_back=1)


def sum_sales_to_date(
    pos: DataFrame, products: DataFrame, calendar: DataFrame, cutoff: date | None
) -> DataFrame:
    """Sum period-, quarter- and year-to-date sales by retailer and category. Timeframes overlap."""
    day_counts = days_to_date(calendar, cutoff)
    in_current_year, in_prior_year = _current_and_year_ago_filters(
        cutoff, max(day_counts.values())
    )
    sales = pos.where(in_current_year | in_prior_year).select(
        "retlr_nm", "gtin", "fisc_dt", "sale_val", "sale_qty"
    )
    daily_sales = (
        with_category(sales, products)
        .groupBy("retlr_nm", "category", "fisc_dt")
        .agg(*measure_sums("sale_val", "sale_qty"))
    )
    timeframes = F.map_from_arrays(
        F.lit(list(day_counts)), F.lit(list(day_counts.values()))
    )
    is_current, is_year_ago = _current_and_year_ago_filters(cutoff, F.col("days"))
    return (
        daily_sales.select("*", F.explode(timeframes).alias("tmfrm_cd", "days"))
        .where(is_current | is_year_ago)
        .groupBy("tmfrm_cd", "retlr_nm", "category")
        .agg(
            sum_amounts_or_zero(F.when(is_current, F.col("sale_val"))).alias(
                "sale_val"
            ),
            sum_amounts_or_zero(F.when(is_year_ago, F.col("sale_val"))).alias(
                "yr_ago_sale_val"
            ),
            sum_or_zero(F.when(is_current, F.col("sale_qty"))).alias("sale_qty"),
            sum_or_zero(F.when(is_year_ago, F.col("sale_qty"))).alias(
                "yr_ago_sale_qty"
            ),
        )
    )


def rank_movers(
    pos: DataFrame, cutoff: date | None, top_n: int = 5, days: int = DAYS_PER_QUARTER
) -> DataFrame:
    """Rank each retailer's ``top_n`` gaining and declining barcodes; ties go to the lower barcode.

    Spark applies the limit in every task before the shuffle, avoiding skew from large retailers.
    """
    is_current, is_year_ago = _current_and_year_ago_filters(cutoff, days)
    change = F.col("change_val")
    rank_window = Window.partitionBy("retlr_nm", "move_cd").orderBy(
        F.abs(change).desc(), "gtin"
    )
    return (
        pos.where(not_null("retlr_nm", "gtin") & (is_current | is_year_ago))
        .groupBy("retlr_nm", "gtin")
        .agg(
            sum_amounts_or_zero(F.when(is_current, F.col("sale_val"))).alias(
                "sale_val"
            ),
            sum_amounts_or_zero(F.when(is_year_ago, F.col("sale_val"))).alias(
                "yr_ago_sale_val"
            ),
        )
        .withColumn(
            "change_val",
            (F.col("sale_val") - F.col("yr_ago_sale_val")).cast(TOTAL_TYPE),
        )
        .where(change != 0)
        .withColumn("move_cd", F.when(change > 0, "gain").otherwise("decline"))
        .withColumn("move_rank", F.row_number().over(rank_window))
        .where(F.col("move_rank") <= top_n)
        .select(
            "retlr_nm",
            "move_cd",
            "move_rank",
            "gtin",
            "sale_val",
            "yr_ago_sale_val",
            change,
        )
    )


def pos_to_date_totals(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Compare period-, quarter- and year-to-date sales with the same weekdays a year earlier."""
    pos, products, calendar = read_tables(
        spark, data_dir, "pos", "products", "calendar"
    )
    return sum_sales_to_date(pos, products, calendar, find_cutoff(pos, rules))


def top_movers(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return each retailer's top five year-over-year gains and declines for the latest 13 weeks."""
    pos = read_table(spark, data_dir, "pos")
    return rank_movers(pos, find_cutoff(pos, rules))
