"""Recommend products for each store based on what similar stores sell."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.columns import not_null, positive
from tillweek.functions.fiscal import date_literal
from tillweek.operators.joins import lookup_join
from tillweek.plans.dimensions import with_category
from tillweek.plans.models.segments import SEGMENTS, cluster_stores
from tillweek.plans.selections import LISTING_KEY, filter_known_listings
from tillweek.sources.inputs import read_tables
from tillweek.sources.scratch import stage

LAST_TRAINING_DAY = date(2023, 12, 30)

# Prior strength, as a pseudo-count of stores, for smoothing segment rates towards the market rate.
PRIOR_STORES = 20


def recommend_products(
    pos: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    cutoff_date: date = LAST_TRAINING_DAY,
    top_n: int = 10,
    num_segments: int = SEGMENTS,
) -> DataFrame:
    """Recommend the ``top_n`` barcodes each store had not sold by ``cutoff_date``.

    Stores are clustered by the category mix of their assortment, and a barcode's score is the
    smoothed share of stores in the segment that sell it. Barcodes are ranked once per segment. Each
    store gets the highest-ranked ones it has not sold, which is exact without scoring every
    store-barcode pair. ``sold_later`` flags recommendations that the store sold after the cutoff.
    """
    in_training = F.col("fisc_dt") <= date_literal(cutoff_date)
    pairs = (
        pos.where(not_null("fisc_dt") & positive("sale_qty"))
        .groupBy(*LISTING_KEY)
        .agg(
            F.bool_or(in_training).alias("before"),
            F.bool_or(~in_training).alias("after"),
        )
    )
    listings = stage(filter_known_listings(pairs, accounts, products))
    category_mix = with_category(listings.where("before"), products).groupBy(
        "sold_to_nbr", "category"
    )
    assignments = cluster_stores(
        category_mix.agg(F.count("*").alias("weight")), num_segments
    )
    assortments = listings.groupBy("sold_to_nbr").agg(
        *(
            F.collect_list(F.when(F.col(c), F.col("gtin"))).alias(c)
            for c in ("before", "after")
        )
    )
    stores = stage(
        assignments.select("sold_to_nbr", "segment_nbr").join(
            assortments, "sold_to_nbr"
        )
    )

    candidates = F.slice("ranking", 1, F.size("before") + top_n)
    unsold = F.filter(
        candidates, lambda entry: ~F.array_contains("before", entry["gtin"])
    )
    recommendations = lookup_join(
        stores, stage(_rank_barcodes(stores)), "segment_nbr", "inner"
    ).select(
        "sold_to_nbr",
        "after",
        F.posexplode(F.slice(unsold, 1, top_n)).alias("place", "pick"),
    )
    return recommendations.select(
        "sold_to_nbr",
        (F.col("place") + 1).alias("rec_rank"),
        "pick.gtin",
        "pick.score",
        F.array_contains("after", F.col("pick.gtin")).alias("sold_later"),
    )


def _rank_barcodes(stores: DataFrame) -> DataFrame:
    """Return one row per segment with all training barcodes sorted by descending score.

    The ranking array is bounded by the size of the product catalogue.
    """
    segment_sizes = dict(stores.groupBy("segment_nbr").count().collect()) or {1: 1}
    segment_stats = (
        F.struct(
            F.lit(segment).alias("segment_nbr"),
            F.lit(size).alias("peers"),
            F.count_if(F.col("segment_nbr") == segment).alias("sellers"),
        )
        for segment, size in segment_sizes.items()
    )
    market_rate = F.count("*") / sum(segment_sizes.values())
    smoothed_count = F.col("sellers") + F.col("market_rate") * PRIOR_STORES
    score = smoothed_count / (F.col("peers") + PRIOR_STORES)
    entry = F.struct((-score).alias("order"), "gtin", score.alias("score"))
    return (
        stores.select("segment_nbr", F.explode("before").alias("gtin"))
        .groupBy("gtin")
        .agg(
            market_rate.alias("market_rate"),
            F.array(*segment_stats).alias("by_segment"),
        )
        .select("gtin", "market_rate", F.inline("by_segment"))
        .groupBy("segment_nbr")
        .agg(F.sort_array(F.collect_list(entry)).alias("ranking"))
    )


def assortment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products each store does not sell yet, based on what similar stores sell."""
    return recommend_products(
        *read_tables(spark, data_dir, "pos", "accounts", "products")
    )
