"""Track the distribution and sales of new barcodes after launch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.functions.amounts import TOTAL_TYPE, sum_amounts, sum_amounts_or_zero
from tillweek.functions.fiscal import WEEKS_PER_QUARTER, weeks_between
from tillweek.operators.joins import lookup_join
from tillweek.plans.selections import LISTING_KEY, select_calendar_sales
from tillweek.sources.inputs import read_tables
from tillweek.sources.scratch import stage


def track_launches(
    pos: DataFrame, calendar: DataFrame, min_history_weeks: int = WEEKS_PER_QUARTER
) -> DataFrame:
    """Compute weekly reach and sales of barcodes launched after at least ``min_history_weeks``.

    Launch dates are found first, so that only new barcodes are shuffled by store. Cumulative
    reach is a running total of the stores that sell a barcode for the first time.
    """
    week = F.col("fisc_wk_end_dt")
    sales = select_calendar_sales(pos, calendar, LISTING_KEY, ["sale_val"]).select(
        *LISTING_KEY, week, "sale_val"
    )
    launches = stage(sales.groupBy("gtin").agg(F.min(week).alias("launch_wk_end_dt")))
    history_start = launches.agg(F.min("launch_wk_end_dt")).scalar()
    new_products = launches.where(
        weeks_between(history_start, "launch_wk_end_dt") >= min_history_weeks
    )

    launch_cols = ["weeks_since_launch", "launch_wk_end_dt"]
    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("weeks_since_launch")
    running_window = Window.partitionBy("gtin").orderBy("weeks_since_launch")
    return (
        lookup_join(sales, new_products, "gtin", "inner")
        .withColumn("weeks_since_launch", weeks_between("launch_wk_end_dt", week))
        .groupBy(*LISTING_KEY, *launch_cols)
        .agg(sum_amounts("sale_val").alias("sale_val"))
        .withColumn("is_first", F.row_number().over(listing_window) == 1)
        .groupBy("gtin", *launch_cols)
        .agg(
            F.count("*").alias("selling_stores"),
            F.count_if("is_first").alias("new_stores"),
            sum_amounts_or_zero("sale_val").alias("sale_val"),
        )
        .select(
            "gtin",
            *launch_cols,
            "selling_stores",
            F.sum("new_stores").over(running_window).alias("stores_reached"),
            "sale_val",
            F.sum("sale_val")
            .over(running_window)
            .cast(TOTAL_TYPE)
            .alias("cumulative_val"),
        )
    )


def new_product_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report selling stores, stores reached and cumulative sales per new barcode and week."""
    return track_launches(*read_tables(spark, data_dir, "pos", "calendar"))
