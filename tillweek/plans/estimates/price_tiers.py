"""Approximate price quantiles by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.amounts import safe_divide
from tillweek.plans.dimensions import with_category
from tillweek.plans.selections import select_calendar_sales
from tillweek.sources.inputs import read_tables

# Maps each output column to the quantile it estimates.
PRICE_QUANTILES = {"p10_price": 0.1, "p50_price": 0.5, "p90_price": 0.9}


def estimate_price_quantiles(
    pos: DataFrame, products: DataFrame, calendar: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate row-level price per pound quantiles, with rank error at most ``1 / accuracy``."""
    sales = select_calendar_sales(
        pos, calendar, above_zero=["sale_val", "sale_vol_lb_val"]
    ).select(
        "gtin", "fisc_yr_pd", safe_divide("sale_val", "sale_vol_lb_val").alias("price")
    )
    quantiles = F.percentile_approx("price", list(PRICE_QUANTILES.values()), accuracy)
    return (
        with_category(sales, products)
        .groupBy("category", "fisc_yr_pd")
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(PRICE_QUANTILES)),
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 price per pound by category and period, for price tiering."""
    return estimate_price_quantiles(
        *read_tables(spark, data_dir, "pos", "products", "calendar")
    )
