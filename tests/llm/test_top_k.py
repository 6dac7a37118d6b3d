"""Tests for pivot-based top-k search against brute-force scoring."""

from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_matches_definition, with_clashing_columns
from tests.support import values
from tillweek.llm.queries import nearest_embeddings
from tillweek.llm.top_k import PivotTable, quantise, find_top_k_by_inner_product


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        others = (row for row in candidates if row[0] != query_id)
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id) for vec_id, vector in others
        )
        yield from (
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize(
    "largest", [1, 100, 2**29], ids=["many ties", "ordinary", "huge"]
)
def test_blockwise_search_matches_brute_force(spark, large_plans, largest):
    rng = np.random.default_rng(10)
    random_vectors = (
        rng.integers(-largest, largest + 1, rng.integers(3, 6)) for _ in range(600)
    )
    rows = [*enumerate(vector.tolist() for vector in random_vectors), (600, [])]
    result_df = find_top_k_by_inner_product(
        vectors(spark, rows[::20]),
        vectors(spark, rows),
        5,
        pivots=8,
        block_values=(150, 3000),
    )
    assert values(result_df) == list(brute_force_top_k(rows[::20], rows, 5))


def test_prunes_most_clustered_candidates_without_scoring():
    rng = np.random.default_rng(11)
    centres = rng.normal(0, 100, (20, 32)).round()
    candidates = (centres.repeat(200, axis=0) + rng.normal(0, 5, (4000, 32))).astype(
        np.int64
    )
    pivots = np.vstack([np.zeros(32), centres])
    distances = np.linalg.norm(pivots[:, None] - candidates, axis=2)
    table = PivotTable(np.arange(4000), candidates, distances)
    _, scores, num_scored = table.search(0, candidates[0], distances[:, 0], 5)
    assert scores.tolist() == sorted(candidates[1:] @ candidates[0], reverse=True)[:5]
    assert num_scored < 500


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    invalid = [None, [1.0, None], [float("nan")], [float("-inf")], [1e30]]
    df = spark.createDataFrame(
        [(v,) for v in [[0.5, -0.001], [], *invalid]], "v array<float>"
    )
    actual = [vector for (vector,) in df.select(quantise(F.col("v"), 256)).collect()]
    assert actual == [[128, -1], [], *[None] * len(invalid)]


def test_handles_nulls_duplicates_few_candidates_and_clashing_columns(spark):
    rows = [
        (0, [1]),
        (0, [1]),
        (1, [2]),
        (1, [2]),
        (2, [-3]),
        (3, None),
        (4, [None]),
        (None, [9]),
    ]
    df = with_clashing_columns(vectors(spark, rows), "score", "distances", "query_id")
    result_df = find_top_k_by_inner_product(df.where("vec_id IN (0, 3, 4)"), df, 5)
    assert values(result_df) == [(0, 1, 1, 2), (0, 2, 1, 2), (0, 3, 2, -3)]


def test_handles_empty_queries_or_candidates(spark):
    df = vectors(spark, [(1, [1]), (2, [1])])
    empty_df = vectors(spark, [])
    assert find_top_k_by_inner_product(empty_df, df, 5).isEmpty()
    assert find_top_k_by_inner_product(df, empty_df, 5).isEmpty()


def test_sample_embeddings_match_sql_definition(spark, sample_dir):
    assert_matches_definition(spark, nearest_embeddings, sample_dir)
