"""Exact maximum inner product search with pivot-based candidate pruning.

Each vector's distances to a small, shared set of pivots are precomputed. By the triangle
inequality, the largest difference between a query's and a candidate's pivot distances is a lower
bound on their distance, which gives an upper bound on their inner product. Candidates are scored in
descending order of that bound until none can reach the top k (LAESA; Mico, Oncina and Vidal, 1994).

Queries and candidates are cogrouped in bounded blocks, so neither side is broadcast or collected.
Integer vectors make scores and ties deterministic across machines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillweek.llm.arrays import as_lists, flatten_lists
from tillweek.llm.tasks import Columns, with_computed_columns, working_stages
from tillweek.sources.scratch import stage

NUM_PIVOTS = 32
PIVOT_SAMPLE_ROWS = 2048

# Number of values (vector components plus pivot distances) per candidate block and per query block.
CANDIDATE_BLOCK_VALUES = 2**22
QUERY_BLOCK_VALUES = 2**20

_MAX_SQUARED_NORM = 2.0**62
_INITIAL_STEP_SIZE = 64
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score long"

# Bounds are widened by this fraction of the squared norms, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each vector component as ``floor(scale * x)``.

    Return null if the vector is null, has a null or non-finite component, or has a norm large
    enough that an inner product could overflow 64 bits.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    floored = F.transform(scaled, lambda x: F.floor(x))
    return F.when(squared_norm < _MAX_SQUARED_NORM, floored)


def find_top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = NUM_PIVOTS,
    block_values: tuple[int, int] = (QUERY_BLOCK_VALUES, CANDIDATE_BLOCK_VALUES),
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``, as produced by ``quantise``. Candidates
    with the same ID as the query are excluded, and ties are broken by ascending ID. Pivots are
    selected from a sample of ``PIVOT_SAMPLE_ROWS`` candidates and affect only performance.

    Rows with a null ID, vector or component are dropped. Shorter vectors are zero-padded. Duplicate
    candidates are ranked separately. Identical queries are deduplicated, and distinct queries with
    the same ID share one ranking. Other columns are ignored. If either input is empty, the result
    is empty.
    """
    spark = candidates.sparkSession
    with working_stages(spark) as stages:
        candidates, queries = (
            _filter_valid_vectors(candidates),
            _filter_valid_vectors(queries).distinct(),
        )
        sample = candidates.orderBy(F.xxhash64("vec_id", "vector")).limit(
            PIVOT_SAMPLE_ROWS
        )
        pivot_vectors = _select_farthest_pivots(
            _to_padded_matrix(sample.toArrow()["vector"].combine_chunks()), pivots
        )
        queries, candidates = (
            stage(_with_pivot_distances(df, pivot_vectors))
            for df in (queries, candidates)
        )
        num_query_blocks = _count_blocks(queries, block_values[0])
        cores_per_block = spark.sparkContext.defaultParallelism // num_query_blocks
        num_candidate_blocks = max(
            _count_blocks(candidates, block_values[1]), cores_per_block
        )

        def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return _search_block(query_block, candidate_block, k)

        keys = ("query_block", "candidate_block")
        query_groups = _deal(
            queries, keys, num_query_blocks, num_candidate_blocks
        ).groupBy(*keys)
        candidate_groups = _deal(
            candidates, keys[::-1], num_candidate_blocks, num_query_blocks
        ).groupBy(*keys)
        scored_df = query_groups.cogroup(candidate_groups).applyInArrow(
            search, _SEARCH_RESULT_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        ranked_df = scored_df.select("query_id", rank, "vec_id", "score")
        return stages.keep(stage(ranked_df.where(F.col("rank") <= k)))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _to_padded_matrix(vectors: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with at least ``min_width`` columns."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _euclidean_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(
        vectors - np.pad(point, (0, vectors.shape[1] - len(point))), axis=1
    )


def _select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1], sample.dtype)]
    min_distances = _euclidean_distances(sample, pivots[0])
    while len(pivots) < num_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, _euclidean_distances(sample, pivots[-1])
        )
    return np.stack(pivots)


def _with_pivot_distances(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add pivot ``distances`` and ``ticket``, a unique row ID that spreads duplicates across blocks."""

    def compute_distances(batch: pa.RecordBatch) -> Columns:
        vectors = _to_padded_matrix(batch["vector"], pivots.shape[1])
        distances = np.stack(
            [_euclidean_distances(vectors, pivot) for pivot in pivots], axis=1
        )
        return [
            as_lists(distances.ravel(), np.arange(batch.num_rows + 1) * len(pivots))
        ]

    distances_df = with_computed_columns(
        df, compute_distances, "distances array<double>", vector=F.col("vector")
    )
    return distances_df.withColumn("ticket", F.monotonically_increasing_id())


def _count_blocks(df: DataFrame, block_values: int) -> int:
    num_values = df.agg(
        F.count("*") * F.max(F.size("vector") + F.size("distances"))
    ).first()[0]
    return (num_values or 0) // block_values + 1


def _deal(
    df: DataFrame, block_cols: tuple[str, str], num_blocks: int, num_other_blocks: int
) -> DataFrame:
    """Hash each row into a block and replicate it for every block on the other side."""
    block_id = F.pmod(F.xxhash64("ticket"), F.lit(num_blocks)).cast("int")
    other_block_id = F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    return (
        df.withColumn(block_cols[0], block_id)
        .withColumn(block_cols[1], other_block_id)
        .drop("ticket")
    )


@dataclass(frozen=True)
class PivotTable:
    """Candidate vectors with one row of ``distances`` per pivot. The first pivot is the origin."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray

    def search(
        self, query_id: int, query: np.ndarray, query_distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` candidate IDs, their scores and the number of candidates scored."""
        min_distances = abs(self.distances - query_distances[:, None]).max(axis=0)
        squared_norms = self.distances[0] ** 2 + query_distances[0] ** 2
        tolerance = _ROUNDING_TOLERANCE * (squared_norms + query_distances.max() ** 2)
        upper_bounds = (squared_norms - min_distances**2) / 2 + tolerance
        order = np.argsort(-upper_bounds)
        order = order[self.ids[order] != query_id]
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        num_scored = 0
        while num_scored < len(order) and (
            len(ids) < k or upper_bounds[order[num_scored]] >= scores[-1]
        ):
            batch_indices = order[num_scored : 2 * num_scored + _INITIAL_STEP_SIZE]
            num_scored += len(batch_indices)
            batch_scores = np.einsum(
                "ij,j->i", self.vectors.take(batch_indices, axis=0), query
            )
            if len(ids) == k:
                meets_threshold = batch_scores >= scores[-1]
                batch_indices = batch_indices[meets_threshold]
                batch_scores = batch_scores[meets_threshold]
            ids = np.append(ids, self.ids[batch_indices])
            scores = np.append(scores, batch_scores)
            top_indices = np.lexsort([ids, -scores])[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        return ids, scores, num_scored


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows and k > 0:
        vectors = _to_padded_matrix(candidates["vector"].combine_chunks())
        distances = _to_padded_matrix(candidates["distances"].combine_chunks()).T.copy()
        table = PivotTable(candidates["vec_id"].to_numpy(), vectors, distances)
        width = vectors.shape[1]
        for query_id, query, query_distances in zip(
            queries["vec_id"].to_numpy(),
            _to_padded_matrix(queries["vector"].combine_chunks(), width)[:, :width],
            _to_padded_matrix(queries["distances"].combine_chunks()),
        ):
            ids, scores, _ = table.search(query_id, query, query_distances, k)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )
