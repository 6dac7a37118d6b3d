"""Estimate the price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.amounts import safe_divide
from tillweek.plans.dimensions import with_category
from tillweek.plans.selections import LISTING_KEY, sum_priced_sales
from tillweek.sources.inputs import read_tables

# Prices are treated as constant if the sum of squared log-price deviations is below this threshold.
MIN_PRICE_VARIATION = 1e-9


def estimate_elasticity(
    pos: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Regress log weekly units on log price per category, with store-barcode fixed effects.

    The fixed effects control for store size and product popularity. Each series' central moments
    are mergeable aggregates, so the regression needs only one pass over the weekly data.
    """
    log_price = F.log(safe_divide("sale_val", "sale_qty"))
    log_qty = F.log("sale_qty")
    week_count = F.count("*")
    series_moments = (
        sum_priced_sales(pos, calendar, LISTING_KEY, per="fisc_wk_end_dt")
        .groupBy(*LISTING_KEY)
        .agg(
            week_count.alias("weeks"),
            (F.var_pop(log_price) * week_count).alias("variation"),
            (F.covar_pop(log_price, log_qty) * week_count).alias("covariation"),
        )
    )
    sum_squares = F.sum("variation")
    slope = F.when(
        sum_squares >= MIN_PRICE_VARIATION, F.sum("covariation") / sum_squares
    )
    return (
        with_category(series_moments, products)
        .groupBy("category")
        .agg(
            F.count("*").alias("series_count"),
            F.sum("weeks").alias("week_count"),
            slope.alias("elasticity"),
        )
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly demand in each category."""
    return estimate_elasticity(
        *read_tables(spark, data_dir, "pos", "products", "calendar")
    )
