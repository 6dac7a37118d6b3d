"""Product unit prices over time and across retailers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.amounts import (
    sum_amounts,
    from_cents,
    measure_sums,
    safe_divide,
    unit_price_cents,
)
from tillweek.functions.columns import positive
from tillweek.operators.running import with_running_totals
from tillweek.operators.year_ago import with_year_ago
from tillweek.plans.selections import select_priced_sales, sum_priced_sales
from tillweek.sources.inputs import read_tables


def average_weekly_prices(pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute unit, per-pound and year-ago unit prices by retailer, barcode and week.

    The price per pound uses only rows with a positive weight.
    """
    series_keys = ["retlr_nm", "gtin"]
    per_lb_sums = measure_sums(
        "sale_val", "sale_vol_lb_val", where=positive("sale_vol_lb_val")
    )
    df = (
        select_priced_sales(pos, calendar, known=series_keys)
        .groupBy(*series_keys, "fisc_yr_wk")
        .agg(
            *measure_sums("sale_val", "sale_qty"),
            safe_divide(sum_amounts("sale_val"), F.sum("sale_qty")).alias("unit_price"),
            safe_divide(*per_lb_sums).alias("price_per_lb"),
        )
    )
    yoy = with_year_ago(
        df, series_keys, F.col("fisc_yr_wk").try_cast("int"), ["unit_price"]
    )
    return yoy.withColumn("price_ratio", safe_divide("unit_price", "yr_ago_unit_price"))


def compare_with_market(pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each retailer's price with the rest of the market, per barcode and period.

    Rest-of-market totals are the group totals minus the retailer's own, which avoids a self-join.
    Rank 1 is the cheapest.
    """
    sales = sum_priced_sales(pos, calendar, ["retlr_nm", "gtin"], per="fisc_yr_pd")
    priced_sales = sales.withColumn("cents", unit_price_cents("sale_val", "sale_qty"))
    item_keys = ["gtin", "fisc_yr_pd"]
    measures = ["sale_val", "sale_qty"]
    rest_cents = unit_price_cents(
        *(F.col(f"group_{name}") - F.col(name) for name in measures)
    )
    return (
        with_running_totals(priced_sales, item_keys, ["cents"], measures)
        .where(F.col("group_rows") > 1)
        .select(
            *item_keys,
            "retlr_nm",
            F.col("group_rows").alias("retailer_count"),
            from_cents("cents").alias("unit_price"),
            from_cents(rest_cents).alias("rest_price"),
            from_cents(F.col("cents") - rest_cents).alias("price_gap"),
            F.col("position").alias("price_rank"),
        )
    )


def weekly_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average weekly prices per retailer and product, compared year over year."""
    return average_weekly_prices(*read_tables(spark, data_dir, "pos", "calendar"))


def retailer_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each retailer's price gap to the rest of the market, per product and period."""
    return compare_with_market(*read_tables(spark, data_dir, "pos", "calendar"))
