"""Segment stores by category mix using k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.amounts import sum_amounts, sum_amounts_or_zero, safe_divide
from tillweek.functions.columns import fill_null, positive
from tillweek.operators.joins import filter_known_keys
from tillweek.plans.dimensions import with_category
from tillweek.session import run_concurrently
from tillweek.sources.inputs import read_tables
from tillweek.sources.scratch import stage

SEGMENTS = 6

# K-means can converge to a poor local optimum, so published segments use the best of several runs.
KMEANS_RUNS = 3

STORES_PER_TASK = 50_000


def cluster_stores(
    category_mix: DataFrame, num_segments: int = SEGMENTS, num_runs: int = 1
) -> DataFrame:
    """Cluster stores by k-means, given a positive ``weight`` per store and ``category``.

    Returns one row per store with its ``weights`` by category, their ``weight_total``, its
    ``profile`` of category shares and its 1-based ``segment_nbr``. The ``weights`` map is bounded
    by the number of categories in the product master.
    """
    stores = stage(
        category_mix.groupBy("sold_to_nbr").agg(
            F.map_from_entries(F.collect_list(F.struct("category", "weight"))).alias(
                "weights"
            ),
            sum_amounts_or_zero("weight").alias("weight_total"),
        )
    )
    distinct_categories = stores.select(F.explode(F.map_keys("weights"))).distinct()
    categories = sorted(name for (name,) in distinct_categories.collect())
    profile = F.transform(
        F.lit(categories).cast("array<string>"),
        lambda name: fill_null(
            safe_divide(F.try_element_at("weights", name), "weight_total"), 0.0
        ),
    )
    profiles = stores.withColumn("profile", profile)
    if not categories:
        return profiles.withColumn("segment_nbr", F.lit(1))

    dataset = profiles.withColumn("features", array_to_vector(F.col("profile")))
    model = _fit_best_kmeans(dataset, num_segments, num_runs)
    assignments = model.transform(dataset).withColumn(
        "segment_nbr", F.col("prediction") + 1
    )
    return assignments.drop("features", "prediction")


def _fit_best_kmeans(
    dataset: DataFrame, num_segments: int, num_runs: int
) -> KMeansModel:
    """Fit ``num_runs`` k-means models and return the one with the lowest training cost.

    Stores are partitioned and sorted deterministically so file layout cannot affect the result.
    """
    spark = dataset.sparkSession
    num_partitions = dataset.count() // STORES_PER_TASK + 1
    sorted_stores = dataset.repartition(
        num_partitions, "sold_to_nbr"
    ).sortWithinPartitions("sold_to_nbr")
    features = sorted_stores.select("features").persist()
    try:
        estimators = (
            KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-3)
            for seed in range(num_runs)
        )
        models = run_concurrently(
            spark, *(partial(kmeans.fit, features) for kmeans in estimators)
        )
    finally:
        features.unpersist()
    return min(models, key=lambda model: round(model.summary.trainingCost, 6))


def segment_stores(
    pos: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    num_segments: int = SEGMENTS,
) -> DataFrame:
    """Segment known stores by sales mix and compute each one's squared distance to its centroid."""
    sales = pos.where(positive("sale_val")).select("sold_to_nbr", "gtin", "sale_val")
    category_mix = (
        with_category(sales, products)
        .groupBy("sold_to_nbr", "category")
        .agg(sum_amounts("sale_val").alias("weight"))
    )
    stores = cluster_stores(
        filter_known_keys(category_mix, accounts, "sold_to_nbr"),
        num_segments,
        KMEANS_RUNS,
    )
    centroids = (
        stores.select("segment_nbr", F.posexplode("profile").alias("axis", "share"))
        .groupBy("segment_nbr", "axis")
        .agg(F.struct("axis", F.avg("share").alias("share")).alias("mean"))
        .groupBy("segment_nbr")
        .agg(F.sort_array(F.collect_list("mean"))["share"].alias("centre"))
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    max_weight = F.array_max(F.map_values("weights"))
    top_categories = F.map_keys(
        F.map_filter("weights", lambda _, weight: weight == max_weight)
    )
    # Safe to broadcast: there is only one centroid per segment.
    return stores.join(F.broadcast(centroids), "segment_nbr").select(
        "sold_to_nbr",
        F.col("weight_total").alias("sale_val"),
        F.array_min(top_categories).alias("top_category"),
        "segment_nbr",
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x).alias(
            "distance"
        ),
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into six segments by category mix for assortment and trade planning."""
    return segment_stores(*read_tables(spark, data_dir, "pos", "accounts", "products"))
