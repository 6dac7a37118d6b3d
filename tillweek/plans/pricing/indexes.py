"""Like-for-like price indexes over time and across retailers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.functions.amounts import sum_amounts_or_zero, safe_divide, sum_or_zero
from tillweek.functions.columns import fill_null
from tillweek.operators.joins import lookup_join
from tillweek.plans.dimensions import with_category
from tillweek.plans.selections import sum_priced_sales
from tillweek.sources.inputs import read_tables
from tillweek.sources.scratch import restage, stage, temporary_stages

BASE_INDEX = 100.0

_ITEM_KEY = ("gtin", "fisc_yr_pd")


def _cost_ratio(qty_col: str) -> Column:
    """Return an aggregate of basket cost at current prices divided by cost at previous prices."""
    return F.sum(F.col("price") * F.col(qty_col)) / F.sum(
        F.col("old_price") * F.col(qty_col)
    )


def chain_fisher_index(
    pos: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute a chained Fisher index per category from barcodes sold in consecutive periods.

    Each barcode is matched to the last period in which it sold. Only matches to the category's
    previous period with sales contribute to the link ratio, which defaults to 1 if there are none.
    """
    sales = with_category(
        sum_priced_sales(pos, calendar, ["gtin"], per="fisc_yr_pd"), products
    )
    gtin_window = Window.partitionBy("gtin").orderBy("fisc_yr_pd")
    lag_cols = {"old_pd": "fisc_yr_pd", "old_price": "price", "old_qty": "sale_qty"}
    links = (
        sales.withColumn("price", safe_divide("sale_val", "sale_qty"))
        .withColumns(
            {alias: F.lag(name).over(gtin_window) for alias, name in lag_cols.items()}
        )
        .groupBy("category", "fisc_yr_pd", "old_pd")
        .agg(
            F.count("*").alias("products"),
            F.sqrt(_cost_ratio("old_qty") * _cost_ratio("sale_qty")).alias("fisher"),
        )
    )
    window = Window.partitionBy("category").orderBy("fisc_yr_pd")
    previous_pd = F.max("fisc_yr_pd").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_link = F.col("is_link")
    return (
        links.withColumn("is_link", F.col("old_pd") == previous_pd)
        .groupBy("category", "fisc_yr_pd")
        .agg(
            sum_or_zero(F.when(is_link, F.col("products"))).alias("matched_products"),
            fill_null(F.max(F.when(is_link, F.col("fisher"))), 1.0).alias("link_ratio"),
        )
        .withColumn("price_index", F.product("link_ratio").over(window) * BASE_INDEX)
    )


def estimate_price_levels(
    pos: DataFrame, calendar: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate Geary-Khamis price levels per retailer, normalised to a sales-weighted mean of 1.

    An item is a (barcode, period) pair. Each iteration computes a common price per item from sales
    deflated by the retailer levels, then sets each level to the retailer's sales value divided by
    the cost of its quantities at common prices. Scaling the input levels scales the output by the
    same factor, so they only need to be normalised once, at the end.

    Both steps use map-side partial aggregation, so a retailer's sales are never shuffled to a
    single partition. Each iteration shuffles and stages only per-item and per-retailer sums.
    """
    sales = sum_priced_sales(pos, calendar, ["retlr_nm", "gtin"], per="fisc_yr_pd")
    with temporary_stages() as stages:
        staged = stage(sales.withColumn("value", F.col("sale_val").cast("double")))

        def run_iteration(retailers: DataFrame) -> DataFrame:
            levels = retailers.select("retlr_nm", "level")
            return _update_price_levels(
                staged, lookup_join(staged, levels, "retlr_nm", "inner")
            )

        retailers = stage(
            _update_price_levels(staged, staged.withColumn("level", F.lit(1.0)))
        )
        for _ in range(iterations - 1):
            retailers = restage(retailers, run_iteration)
        stages.keep(retailers)
    mean = retailers.agg(
        safe_divide(F.sum(F.col("level") * F.col("sale_val")), F.sum("sale_val"))
    )
    return retailers.withColumn("price_level", F.col("level") / mean.scalar()).drop(
        "level"
    )


def _update_price_levels(sales: DataFrame, sales_with_levels: DataFrame) -> DataFrame:
    """Return each retailer's totals and new ``level``, using prices deflated by the old levels."""
    price = F.sum(F.col("value") / F.col("level")) / F.sum("sale_qty")
    common_prices = sales_with_levels.groupBy(*_ITEM_KEY).agg(
        price.alias("common_price")
    )
    return (
        lookup_join(sales, common_prices, _ITEM_KEY, "inner")
        .groupBy("retlr_nm")
        .agg(
            sum_amounts_or_zero("sale_val").alias("sale_val"),
            F.count("*").alias("item_count"),
            (F.sum("value") / F.sum(F.col("sale_qty") * F.col("common_price"))).alias(
                "level"
            ),
        )
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shelf-price inflation per category and period as a chained Fisher index (base 100)."""
    return chain_fisher_index(
        *read_tables(spark, data_dir, "pos", "products", "calendar")
    )


def retailer_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price levels that are comparable across retailers with different assortments."""
    return estimate_price_levels(*read_tables(spark, data_dir, "pos", "calendar"))
