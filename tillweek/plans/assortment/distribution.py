"""Product distribution, sales velocity and distribution voids."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.amounts import sum_amounts, safe_divide
from tillweek.functions.columns import not_null, positive
from tillweek.functions.fiscal import DAYS_PER_QUARTER, in_last_days
from tillweek.operators.joins import lookup_join
from tillweek.plans.dimensions import join_calendar, with_period_length
from tillweek.plans.selections import LISTING_KEY, sum_priced_sales
from tillweek.plans.summary.cutoff import find_cutoff
from tillweek.sources.inputs import read_table, read_tables
from tillweek.sources.scratch import stage


def measure_distribution(pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute numeric and sales-weighted distribution, and velocity, per barcode and period."""
    store_period_keys = ["sold_to_nbr", "fisc_yr_pd"]
    listings = stage(sum_priced_sales(pos, calendar, LISTING_KEY, per="fisc_yr_pd"))
    stores = listings.groupBy(*store_period_keys).agg(
        sum_amounts("sale_val").alias("store_val")
    )
    markets = stores.groupBy("fisc_yr_pd").agg(
        F.count("*").alias("active_stores"),
        sum_amounts("store_val").alias("market_val"),
    )
    products = (
        lookup_join(listings, stores, store_period_keys, "inner")
        .groupBy("gtin", "fisc_yr_pd")
        .agg(
            F.count("*").alias("selling_stores"),
            sum_amounts("store_val").alias("reached_val"),
            F.sum("sale_qty").alias("sale_qty"),
        )
    )
    store_weeks = F.col("selling_stores") * F.col("period_weeks")
    return with_period_length(
        join_calendar(products, markets, "fisc_yr_pd"), calendar
    ).select(
        "gtin",
        "fisc_yr_pd",
        "selling_stores",
        safe_divide("selling_stores", "active_stores").alias("numeric_distribution"),
        safe_divide("reached_val", "market_val").alias("weighted_distribution"),
        safe_divide("sale_qty", store_weeks).alias("units_per_store_week"),
    )


def find_voids(
    pos: DataFrame,
    cutoff: date | None,
    core_percent: int = 20,
    days: int = DAYS_PER_QUARTER,
) -> DataFrame:
    """Find the retailer's core barcodes that each store did not sell in the last ``days`` days.

    A barcode is core if at least two stores and ``core_percent`` of the retailer's stores sell it.
    This bounds the join size: stores times core barcodes is at most ``100 / core_percent`` times
    the number of store-barcode pairs with sales.
    """
    keys = ["retlr_nm", *LISTING_KEY]
    is_recent_sale = (
        not_null(*keys) & positive("sale_val") & in_last_days("fisc_dt", cutoff, days)
    )
    sales = stage(
        pos.where(is_recent_sale)
        .groupBy(*keys)
        .agg(sum_amounts("sale_val").alias("sale_val"))
    )
    stores = sales.select("retlr_nm", "sold_to_nbr").distinct()
    retailers = stores.groupBy("retlr_nm").agg(F.count("*").alias("retailer_stores"))
    products = sales.groupBy("retlr_nm", "gtin").agg(
        F.count("*").alias("selling_stores"),
        safe_divide(sum_amounts("sale_val"), F.count("*")).alias("expected_val"),
    )
    selling_stores = F.col("selling_stores")
    core_products = lookup_join(
        products.where(selling_stores > 1), retailers, "retlr_nm", "inner"
    ).where(selling_stores * 100 >= F.col("retailer_stores") * core_percent)
    return (
        lookup_join(stores, core_products, "retlr_nm", "inner")
        .join(sales, keys, "left_anti")
        .select(*keys, "retailer_stores", "selling_stores", "expected_val")
    )


def distribution_and_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's distribution and its velocity in selling stores, by period."""
    return measure_distribution(*read_tables(spark, data_dir, "pos", "calendar"))


def distribution_voids(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Report the retailer's core products that each store does not sell, with potential sales."""
    pos = read_table(spark, data_dir, "pos")
    return find_voids(pos, find_cutoff(pos, rules))
