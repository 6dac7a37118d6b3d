"""Frequent itemset mining for products that stores often carry together.

Itemsets grow one barcode at a time, using aggregations that can spill, so no task holds a tree or a
candidate list in memory. Each level has one *projection* per frequent itemset per assortment: the
itemset (``members``) and the suffix of the assortment's barcodes that sort after it (``rest``).
Identical projections are merged into one row with a ``weight``.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.operators.joins import lookup_join
from tillweek.operators.layout import union_all
from tillweek.plans.selections import LISTING_KEY, select_calendar_sales
from tillweek.sources.inputs import read_tables
from tillweek.sources.scratch import restage, stage, temporary_stages


def find_frequent_itemsets(
    pos: DataFrame, calendar: DataFrame, min_percent: int = 1, min_count: int = 25
) -> DataFrame:
    """Find sets of two or more barcodes with support of at least ``min_percent`` and ``min_count``.

    Support is counted over assortments. An assortment is the set of barcodes one store sold in one
    period, so it is no larger than the catalogue. There is no limit on itemset size.
    """
    with temporary_stages() as stages:
        projections = stage(
            select_calendar_sales(pos, calendar, LISTING_KEY, above_zero=["sale_qty"])
            .select(*LISTING_KEY, "fisc_yr_pd")
            .distinct()
            .groupBy("sold_to_nbr", "fisc_yr_pd")
            .agg(F.sort_array(F.collect_list("gtin")).alias("rest"))
            .select(F.array().cast("array<string>").alias("members"), "rest")
            .withColumn("weight", F.lit(1))
        )
        num_assortments = max(projections.count(), 1)
        min_freq = max(
            min_count, math.ceil(Fraction(num_assortments * min_percent, 100))
        )
        levels = [stage(_find_frequent_extensions(projections, min_freq))]
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        while levels[-1].count() > len(levels):
            projections = restage(
                projections, lambda df: _extend_itemsets(df, levels[-1])
            )
            levels.append(stage(_find_frequent_extensions(projections, min_freq)))
        return stages.keep(
            stage(_compute_itemset_metrics(union_all(levels), num_assortments))
        )


def _find_frequent_extensions(projections: DataFrame, min_freq: int) -> DataFrame:
    """Return each ``gtin`` that extends ``members`` to a frequent itemset, with its ``freq``."""
    return (
        projections.select("members", "weight", F.explode("rest").alias("gtin"))
        .groupBy("members", "gtin")
        .agg(F.sum("weight").alias("freq"))
        .where(F.col("freq") >= min_freq)
    )


def _extend_itemsets(projections: DataFrame, extensions: DataFrame) -> DataFrame:
    """Build the next level. A barcode that cannot extend an itemset cannot extend its supersets."""
    frequent_items = extensions.groupBy("members").agg(
        F.collect_list("gtin").alias("useful")
    )
    suffix = F.slice("rest", F.col("place") + 2, F.size("rest"))
    return (
        lookup_join(projections, frequent_items, "members", "inner")
        .select("members", "weight", F.array_intersect("rest", "useful").alias("rest"))
        .select("*", F.posexplode("rest").alias("place", "gtin"))
        .where(F.col("place") + 1 < F.size("rest"))
        .groupBy(
            F.array_append("members", F.col("gtin")).alias("members"),
            suffix.alias("rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _compute_itemset_metrics(itemsets: DataFrame, num_assortments: int) -> DataFrame:
    support = F.col("freq") / num_assortments
    is_singleton = F.size("members") == 0
    singletons = itemsets.where(is_singleton).select(
        "gtin", support.alias("own_support")
    )
    members = (
        itemsets.where(~is_singleton)
        .select(F.array_append("members", F.col("gtin")).alias("members"), "freq")
        .withColumn("gtin", F.explode("members"))
    )
    return (
        lookup_join(members, singletons, "gtin", "inner")
        .groupBy("members", "freq")
        .agg(F.product("own_support").alias("by_chance"))
        .select(
            F.array_join("members", ",").alias("gtins"),
            F.size("members").alias("set_size"),
            F.col("freq").alias("assortment_count"),
            support.alias("support"),
            (support / F.col("by_chance")).alias("lift"),
        )
    )


def frequent_assortments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product sets that stores often sell in the same period, for assortment planning."""
    return find_frequent_itemsets(*read_tables(spark, data_dir, "pos", "calendar"))
