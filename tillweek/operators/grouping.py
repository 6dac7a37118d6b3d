"""Aggregation over high-cardinality keys, with nearly as many groups as rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tillweek.operators.hot_keys import MAX_ROWS_PER_KEY, in_skewed_bucket, key_bucket
from tillweek.operators.layout import union_all
from tillweek.operators.sizing import estimate_num_partitions, usual_tasks


def aggregate_in_bounded_partitions(
    df: DataFrame,
    key_cols: Sequence[str],
    aggregates: Sequence[Column],
    in_order: bool = False,
) -> DataFrame:
    """Compute ``df.groupBy(*key_cols).agg(*aggregates)`` with bounded partition sizes.

    Map-side aggregation would hold an entire file split in memory for little benefit, so rows are
    counted and shuffled first. Only hot keys are partially aggregated before the shuffle.

    If ``in_order`` is set, rows are range-partitioned by key, so a table partitioned by the first
    key column can be written without another shuffle.
    """
    spark = df.sparkSession
    bucket_counts = dict(df.groupBy(key_bucket(key_cols)).count().collect())
    num_partitions = estimate_num_partitions(spark, sum(bucket_counts.values()))
    is_skewed = in_skewed_bucket(key_cols, bucket_counts, MAX_ROWS_PER_KEY)
    regular_df, skewed_dfs = (
        (df, []) if is_skewed is None else (df.where(~is_skewed), [df.where(is_skewed)])
    )
    if num_partitions > usual_tasks(spark):
        regular_df = (
            regular_df.repartitionByRange if in_order else regular_df.repartition
        )(num_partitions, *key_cols)
    elif in_order:
        regular_df = regular_df.repartitionByRange(*key_cols)
    return union_all(
        subset_df.groupBy(*key_cols).agg(*aggregates)
        for subset_df in (regular_df, *skewed_dfs)
    )
