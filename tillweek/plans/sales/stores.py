"""Store-level sales trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.functions.amounts import TOTAL_TYPE, sum_amounts_or_zero, safe_divide
from tillweek.functions.columns import fill_null
from tillweek.functions.fiscal import WEEKS_PER_YEAR, week_index
from tillweek.operators.weekly_series import add_silent_weeks, pause_after
from tillweek.operators.year_ago import with_year_ago
from tillweek.plans.dimensions import with_period_length
from tillweek.plans.selections import select_calendar_sales
from tillweek.sources.inputs import read_tables


def compute_rolling_weekly_sales(pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute rolling sales totals for every week from a store's first sale to its last.

    Missing weeks are zero-filled, so each rolling total is the difference of two cumulative sums.
    """
    store_window = Window.partitionBy("sold_to_nbr").orderBy("fisc_wk_end_dt")
    weekly_sales = (
        select_calendar_sales(pos, calendar, known=["sold_to_nbr"])
        .groupBy("sold_to_nbr", "fisc_wk_end_dt")
        .agg(sum_amounts_or_zero("sale_val").alias("sale_val"))
    )
    filled = add_silent_weeks(weekly_sales, pause_after(["sold_to_nbr"]), sale_val=0)

    def rolling_sum(num_weeks: int, weeks_back: int = 0) -> Column:
        end_total = fill_null(F.lag("running_val", weeks_back).over(store_window), 0)
        prior_total = fill_null(
            F.lag("running_val", weeks_back + num_weeks).over(store_window), 0
        )
        return (end_total - prior_total).cast(TOTAL_TYPE)

    frame = store_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn(
        "running_val", F.sum("sale_val").over(frame).cast(TOTAL_TYPE)
    ).select(
        *filled.columns,
        *(
            rolling_sum(num_weeks).alias(f"last_{num_weeks}_val")
            for num_weeks in (4, 13, 52)
        ),
        rolling_sum(13, weeks_back=WEEKS_PER_YEAR).alias("yr_ago_last_13_val"),
    )


def compare_same_stores(pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute total and comparable-store sales per retailer and period.

    A store is comparable if it has rows in every week of the period in both years.
    """
    store_keys = ["retlr_nm", "sold_to_nbr"]
    # Count distinct weeks with a bitmask: a period's few consecutive weeks never share a bit.
    week_bit = F.call_function(
        "shiftleft", F.lit(1), F.pmod(week_index("fisc_wk_end_dt"), 16)
    )
    period_sales = (
        select_calendar_sales(pos, calendar, known=store_keys)
        .groupBy(*store_keys, "fisc_yr_pd")
        .agg(
            sum_amounts_or_zero("sale_val").alias("sale_val"),
            F.bit_count(F.bit_or(week_bit)).alias("reported_weeks"),
        )
    )
    flagged_sales = with_period_length(period_sales, calendar).withColumn(
        "is_whole", F.col("reported_weeks") == F.col("period_weeks")
    )
    is_comparable = F.col("is_whole") & F.col("yr_ago_is_whole")
    current, year_ago = (
        F.when(is_comparable, F.col(c)) for c in ("sale_val", "yr_ago_sale_val")
    )
    return (
        with_year_ago(flagged_sales, store_keys, "fisc_yr_pd", ["sale_val", "is_whole"])
        .groupBy("retlr_nm", "fisc_yr_pd")
        .agg(
            F.count("*").alias("store_count"),
            F.count_if(is_comparable).alias("comparable_stores"),
            sum_amounts_or_zero("sale_val").alias("sale_val"),
            sum_amounts_or_zero(current).alias("comparable_val"),
            sum_amounts_or_zero(year_ago).alias("yr_ago_comparable_val"),
        )
        .withColumn(
            "sales_ratio", safe_divide("comparable_val", "yr_ago_comparable_val")
        )
    )


def rolling_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 4-, 13- and 52-week sales per store and week, zero-filling missing weeks."""
    return compute_rolling_weekly_sales(
        *read_tables(spark, data_dir, "pos", "calendar")
    )


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retailers' year-over-year growth, excluding openings, closures and reporting gaps."""
    return compare_same_stores(*read_tables(spark, data_dir, "pos", "calendar"))
