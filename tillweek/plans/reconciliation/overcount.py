"""Overcounting of sales value caused by row fan-out in the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.amounts import sum_amounts_or_zero
from tillweek.functions.columns import fill_null
from tillweek.operators.joins import lookup_join
from tillweek.plans.summary.enrichment import (
    select_finished_products,
    is_attributed_by_store,
)
from tillweek.plans.summary.outline import plan_sales
from tillweek.plans.summary.refresh import has_account
from tillweek.plans.summary.sections import filter_reported_stores
from tillweek.plans.summary.year_over_year import group_yoy_weeks
from tillweek.sources.inputs import read_tables


def measure_overcount(
    pos: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile reported sales, counted once, to the summary's current ``sale_val`` per feed.

    Each week's sales fan out by the number of product types in the year-ago week, then by matching
    store rows, then by matching product rows. The duplicates are counted but never materialised.
    """
    cutoff, placement = plan_sales(pos, rules=rules)
    weekly_sales = group_yoy_weeks(
        pos.where(is_attributed_by_store(rules)), cutoff, rules, placement
    ).select(
        "src_nm",
        "sold_to_nbr",
        "gtin",
        F.greatest(F.size("year_ago"), F.lit(1)).cast("long").alias("types"),
        F.explode("current.sale_val").alias("sale_val"),
    )
    stores = filter_reported_stores(accounts, rules).where(has_account())
    store_counts = stores.groupBy("sold_to_nbr").agg(F.count("*").alias("store_rows"))
    products_by_gtin = select_finished_products(products, rules).groupBy("gtin")
    product_counts = products_by_gtin.agg(F.count("*").alias("product_rows"))

    value = F.col("sale_val")
    type_fanout = F.col("types")
    type_store_fanout = type_fanout * F.col("store_rows")
    total_fanout = type_store_fanout * fill_null("product_rows", 1)
    return (
        lookup_join(
            lookup_join(weekly_sales, store_counts, "sold_to_nbr", "inner"),
            product_counts,
            "gtin",
        )
        .groupBy("src_nm")
        .agg(
            sum_amounts_or_zero(value).alias("once_val"),
            sum_amounts_or_zero(value * (type_fanout - 1)).alias("type_repeat_val"),
            sum_amounts_or_zero(value * (type_store_fanout - type_fanout)).alias(
                "store_repeat_val"
            ),
            sum_amounts_or_zero(value * (total_fanout - type_store_fanout)).alias(
                "product_repeat_val"
            ),
            sum_amounts_or_zero(value * total_fanout).alias("summary_val"),
        )
    )


def summary_overcount(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Report sales value the summary overcounts due to product types and duplicate master rows."""
    return measure_overcount(
        *read_tables(spark, data_dir, "pos", "accounts", "products"), rules
    )
