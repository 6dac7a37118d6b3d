"""Approximate distinct counts using bounded-size HyperLogLog (HLL) sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.functions.fiscal import week_index
from tillweek.plans.dimensions import with_category
from tillweek.plans.selections import LISTING_KEY, select_calendar_sales
from tillweek.sources.inputs import read_tables
from tillweek.sources.scratch import create_scratch_folder
from tillweek.sources.targets import publish

# 2**13 registers: at most about 8 KiB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13

# Maps each output column to its rolling window length in weeks.
REACH_SPANS = {"pairs_1_week": 1, "pairs_13_weeks": 13, "pairs_52_weeks": 52}


def _distinct_sketch_agg(*columns: str) -> Column:
    """Aggregate ``columns`` into an HLL sketch, hashing first so empty strings are counted."""
    return F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)


def estimate_stores(pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return exact units sold and an approximate distinct store count per barcode and period."""
    return (
        select_calendar_sales(pos, calendar, LISTING_KEY, above_zero=["sale_qty"])
        .groupBy("gtin", "fisc_yr_pd")
        .agg(
            F.sum("sale_qty").alias("sale_qty"),
            F.hll_sketch_estimate(_distinct_sketch_agg("sold_to_nbr")).alias(
                "store_estimate"
            ),
        )
    )


def sketch_weekly_reach(
    pos: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return a row count and an HLL sketch of store-barcode pairs per category and week."""
    sales = select_calendar_sales(pos, calendar, LISTING_KEY, above_zero=["sale_qty"])
    return (
        with_category(sales.select(*LISTING_KEY, "fisc_wk_end_dt"), products)
        .groupBy("category", "fisc_wk_end_dt")
        .agg(
            F.count("*").alias("row_count"),
            _distinct_sketch_agg(*LISTING_KEY).alias("sketch"),
        )
    )


def estimate_rolling_reach(sketches: DataFrame) -> DataFrame:
    """Merge weekly sketches to estimate rolling distinct pair counts without rescanning sales."""
    category_window = Window.partitionBy("category").orderBy("week")
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(
                category_window.rangeBetween(1 - num_weeks, Window.currentRow)
            )
        ).alias(name)
        for name, num_weeks in REACH_SPANS.items()
    )
    indexed = sketches.withColumn("week", week_index("fisc_wk_end_dt"))
    return indexed.select("category", "fisc_wk_end_dt", "row_count", *estimates)


def approx_stores_selling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stores that sold each product in each fiscal period."""
    return estimate_stores(*read_tables(spark, data_dir, "pos", "calendar"))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish weekly sketches and use them to estimate distinct store-product pairs by category."""
    sketches = sketch_weekly_reach(
        *read_tables(spark, data_dir, "pos", "products", "calendar")
    )
    return estimate_rolling_reach(
        publish(sketches, target or create_scratch_folder(spark, "sketches"))
    )
