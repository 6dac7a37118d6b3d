"""Graph traversals of arbitrary depth that need far fewer iterations than hops.

Each iteration uses only aggregations and lookup joins, so adjacency lists are never materialised.
Each staged result replaces the previous one, so losing an executor recomputes only that iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillweek.functions.columns import fill_null
from tillweek.operators.joins import lookup_join
from tillweek.sources.scratch import restage, stage


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until neither changes an edge. The edge count never increases.
    """
    endpoints = [
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    ]
    edges = stage(
        df.where(F.col(src_col) != F.col(dst_col)).select(endpoints).distinct()
    )
    while True:
        edges = restage(
            edges, lambda current_df: _small_star(_large_star(current_df.drop("moved")))
        )
        if edges.where("moved").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if smaller."""
    return lookup_join(edges, _find_min_neighbours(edges, "low"), "low").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges, _find_min_neighbours(edges, "high"), "high", "inner")
    is_unchanged = F.col("low") == F.col("lowest")
    high = F.when(is_unchanged, F.col("high")).otherwise(F.col("low"))
    updated_edges = joined_df.select(
        high.alias("high"),
        F.col("lowest").alias("low"),
        (F.col("moved") | ~is_unchanged).alias("moved"),
    )
    return updated_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def resolve_chains(
    successors: DataFrame, node_col: str, successor_col: str
) -> DataFrame:
    """Resolve each successor chain to its terminal node, returning ``node``, ``last`` and ``hops``.

    ``successors`` has one row per node with a successor. ``last`` and ``hops`` are null for nodes
    that lead into a cycle. Each pointer-jumping iteration doubles the distance covered and resolves
    at least one more node while any acyclic chain remains unresolved.
    """
    paths = stage(
        successors.select(
            F.col(node_col).alias("node"),
            F.col(successor_col).alias("last"),
            F.lit(1).cast("long").alias("hops"),
            F.lit(False).alias("ended"),
        )
    )
    previous_count = None
    unresolved_count = paths.count()
    while unresolved_count not in (0, previous_count):
        paths = restage(paths, _double_paths)
        previous_count = unresolved_count
        unresolved_count = paths.where(~F.col("ended")).count()
    result_cols = [
        F.when(F.col("ended"), F.col(name)).alias(name) for name in ("last", "hops")
    ]
    return paths.select("node", *result_cols)


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each path with the path that starts at its last node."""
    next_paths = paths.toDF("last", "next_last", "next_hops", "next_ended")
    return lookup_join(paths, next_paths, "last").select(
        "node",
        F.coalesce("next_last", "last").alias("last"),
        (F.col("hops") + fill_null("next_hops", 0)).alias("hops"),
        fill_null("next_ended", True).alias("ended"),
    )
