"""Retailers' shares of each category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.amounts import TOTAL_TYPE, sum_amounts_or_zero, safe_divide
from tillweek.operators.running import with_running_totals
from tillweek.operators.year_ago import explode_current_and_year_ago
from tillweek.plans.dimensions import with_category
from tillweek.plans.selections import select_calendar_sales
from tillweek.sources.inputs import read_tables


def compute_category_shares(
    pos: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute each retailer's sales share, rank and year-ago share by category and period.

    Retailers that have left the category still count in the year-ago total. They have no current
    rows, rank last and are dropped at the end.
    """
    market_keys = ["category", "fisc_yr_pd"]
    sales = select_calendar_sales(pos, calendar, known=["retlr_nm"])
    totals = (
        with_category(
            sales.select("gtin", "fisc_yr_pd", "retlr_nm", "sale_val"), products
        )
        .groupBy(*market_keys, "retlr_nm")
        .agg(sum_amounts_or_zero("sale_val").alias("sale_val"))
    )
    yoy_totals = (
        explode_current_and_year_ago(totals, "fisc_yr_pd", ["sale_val"])
        .groupBy(*market_keys, "retlr_nm")
        .agg(
            F.bool_or("is_current").alias("is_current"),
            sum_amounts_or_zero("sale_val").alias("sale_val"),
            sum_amounts_or_zero("yr_ago_sale_val").alias("yr_ago_val"),
        )
    )
    rank_order = [F.desc("is_current"), F.desc("sale_val")]
    ranked = with_running_totals(
        yoy_totals, market_keys, rank_order, ["sale_val", "yr_ago_val"]
    )
    return ranked.where("is_current").select(
        *market_keys,
        "retlr_nm",
        "sale_val",
        F.col("group_sale_val").cast(TOTAL_TYPE).alias("category_val"),
        safe_divide("sale_val", "group_sale_val").alias("sales_share"),
        safe_divide("yr_ago_val", "group_yr_ago_val").alias("yr_ago_sales_share"),
        F.col("position").alias("share_rank"),
    )


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retailer's current and year-ago share of category sales per period."""
    return compute_category_shares(
        *read_tables(spark, data_dir, "pos", "products", "calendar")
    )
