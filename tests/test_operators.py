"""Test the generic operators against brute-force reference implementations."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, settings, values
from tillweek.operators.graph import connected_components, resolve_chains
from tillweek.operators.hot_keys import (
    HASH_BUCKETS,
    MAX_ROWS_PER_KEY,
    find_skewed_buckets,
    find_hot_keys,
)
from tillweek.operators.joins import fits_broadcast, lookup_join, stage_for_size_check
from tillweek.operators.layout import explode_by_conditions
from tillweek.operators.running import with_running_totals


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows have key 0 and a few have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 50 != 1, row_id % 997)
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


def make_edges_df(spark, edges):
    src, dst = zip(*edges)
    return spark.createDataFrame(pa.table({"one": src, "other": dst}))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, large_plans, how):
    fact_df = make_skewed_df(spark, 3000)
    dim_df = spark.range(800).select(
        F.nullif(F.col("id") % 500, F.lit(7)).alias("key"), "id"
    )
    dim_df = dim_df.withColumnRenamed("id", "label")
    salted_df = lookup_join(fact_df, dim_df, "key", how)
    assert_same_rows(salted_df, fact_df.join(dim_df, "key", how))
    assert "Broadcast" not in get_physical_plan(salted_df)


def test_dimension_is_broadcast_only_within_threshold(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
    dim_df = spark.range(2_000_000).select(F.xxhash64("id").alias("key"))
    assert "Broadcast" not in get_physical_plan(
        lookup_join(make_skewed_df(spark, 10**9), dim_df, "key")
    )


def test_filtered_large_table_is_broadcast_after_size_check(spark):
    filtered_df = spark.range(2_000_000).toDF("key").where(F.col("key") % 500_000 == 0)
    assert not fits_broadcast(filtered_df)
    plan = get_physical_plan(
        lookup_join(make_skewed_df(spark, 10**9), filtered_df, "key")
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_salt_ignores_columns_that_may_change_on_retry(spark, large_plans):
    fact_df = make_skewed_df(spark, 100).withColumns(
        {"inexact": F.sqrt("id"), "gathered": F.array("id")}
    )
    plan = get_physical_plan(lookup_join(fact_df, spark.range(9).toDF("key"), "key"))
    assert re.search(r", \(SPARK_PARTITION_ID\(\) % \d+\) AS _salt", plan)


def test_salt_spreads_duplicate_rows_across_partitions(spark, large_plans):
    duplicates_df = spark.range(1_000_000, numPartitions=32).select(
        (F.col("id") * 0).alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            duplicates_df, make_skewed_df(spark, 9), "key", "left_semi"
        )
        rows_per_task = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(rows_per_task) == 1_000_000
    assert max(rows_per_task) < 300_000


def test_staged_dimension_is_not_staged_again(spark, large_plans):
    staged_df = stage_for_size_check(make_skewed_df(spark, 9))
    assert staged_df.inputFiles()
    assert stage_for_size_check(staged_df) is staged_df


def test_lookup_join_rejects_join_types_that_duplicate_dimension_rows(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), "id", "full")


def test_aqe_splits_partitions_still_skewed_after_salting(spark, large_plans):
    fact_df = make_skewed_df(spark, 60_000).select(
        "key", F.sha2(F.col("key").cast("string"), 512)
    )
    dim_df = make_skewed_df(spark, 1000).groupBy("key").count()
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_threshold_conf):
        joined_df = lookup_join(
            fact_df.toDF("key", "payload").where("key < 5"), dim_df, "key"
        )
        joined_df.toArrow()
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("tie_breakers", [["id"], []])
@pytest.mark.parametrize("max_group_rows, is_sliced", [(100, True), (5000, False)])
def test_running_totals_match_window_functions(
    spark, large_plans, tie_breakers, max_group_rows, is_sliced
):
    df = make_skewed_df(spark, 5000).withColumn("amount", F.hash("id") % 20)
    df = df.withColumn("key", F.when(F.col("key") < 600, F.col("key")))
    order_by = [F.desc("amount"), *tie_breakers]
    running_window = Window.partitionBy("key").orderBy(*order_by)
    group_window = Window.partitionBy("key")
    expected_df = df.withColumns(
        {
            "position": F.rank().over(running_window).cast("long"),
            "group_rows": F.count("*").over(group_window),
            "running_amount": F.sum("amount").over(running_window),
            "group_amount": F.sum("amount").over(group_window),
        }
    )
    totals_df = with_running_totals(df, ["key"], order_by, ["amount"], max_group_rows)
    assert_same_rows(totals_df, expected_df)
    assert ("_slice" in get_physical_plan(totals_df)) == is_sliced


def test_explode_emits_one_row_per_matching_condition(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (9,), (None,)], "n int")
    exploded_df = explode_by_conditions(
        df, "tag", {"low": F.col("n") <= 2, "middle": F.col("n").between(2, 3)}
    )
    assert values(exploded_df) == [(1, "low"), (2, "low"), (2, "middle"), (3, "middle")]


def test_detects_hot_keys_and_ignores_uniform_keys(spark):
    df = make_skewed_df(spark, 30_000)
    hot_keys = values(
        df.where(find_hot_keys(df, ["key"], 1000)).select("key").distinct(), "key"
    )
    assert 0 in hot_keys
    assert len(hot_keys) < 5
    assert find_hot_keys(df, ["id"], 1000) is None


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    path = rng.sample(range(1000, 1300), 300)
    edges = list(zip(path, path[1:])) + [(n, n + 1) for n in range(2000, 2100)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    edges += [(5000, leaf) for leaf in range(4800, 5200)] + [(7000, 7000)]

    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        values(connected_components(make_edges_df(spark, edges), "one", "other"))
        == expected
    )


def test_resolve_chains_matches_sequential_traversal(spark):
    rng = random.Random(4)
    successors = {n: rng.randrange(90) for n in range(80)} | {
        n: n + 1 for n in range(100, 230)
    }
    successors |= {300: 300, 301: 300, 310: 311, 311: 312, 312: 310}

    def traverse(start):
        node = start
        for hops in range(len(successors) + 1):
            if node not in successors:
                return start, node, hops
            node = successors[node]
        return start, None, None

    resolved_df = resolve_chains(
        make_edges_df(spark, successors.items()), "one", "other"
    )
    assert values(resolved_df) == [traverse(node) for node in sorted(successors)]


def test_only_hot_key_bucket_is_skewed_at_trillion_row_scale():
    keys_per_bucket = np.random.default_rng(0).multinomial(
        10**9, [1 / HASH_BUCKETS] * HASH_BUCKETS
    )
    rows_per_bucket = dict(enumerate((keys_per_bucket * 1000).tolist()))
    assert find_skewed_buckets(rows_per_bucket, MAX_ROWS_PER_KEY) == []
    rows_per_bucket[7] += 10**7
    assert find_skewed_buckets(rows_per_bucket, MAX_ROWS_PER_KEY) == [7]
