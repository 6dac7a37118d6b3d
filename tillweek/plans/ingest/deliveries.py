"""Deduplicate point-of-sale records, keeping the latest delivery of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.operators.hot_keys import MAX_ROWS_PER_KEY, find_hot_keys
from tillweek.operators.joins import lookup_join
from tillweek.sources.inputs import read_table
from tillweek.sources.schemas import SALE_KEY
from tillweek.sources.scratch import stage


def keep_latest_deliveries(
    pos: DataFrame, max_rows_per_key: int = MAX_ROWS_PER_KEY
) -> DataFrame:
    """Return the distinct rows from each key's latest load, with the number of loads for that key.

    Key comparison is null-safe. Most keys need one shuffle and a window. Hot keys with too many
    rows for one task use an equivalent aggregation, at the cost of additional shuffles.
    """
    is_hot = find_hot_keys(pos, SALE_KEY, max_rows_per_key)
    if is_hot is None:
        return _latest_by_window(pos)
    return _latest_by_window(pos.where(~is_hot)).union(
        _latest_by_aggregate(pos.where(is_hot))
    )


def _latest_by_window(pos: DataFrame) -> DataFrame:
    non_key_cols = [
        "load_ts",
        *(name for name in pos.columns if name not in (*SALE_KEY, "load_ts")),
    ]
    # Sorting on the hash first avoids most comparisons of long, similar strings.
    key_window = Window.partitionBy("key_hash", *SALE_KEY)
    dedup_window = key_window.orderBy(*non_key_cols)
    load_window = key_window.orderBy("load_ts")
    unbounded_window = load_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        pos.withColumn("key_hash", F.xxhash64(*SALE_KEY))
        .withColumn(
            "is_copy", F.rank().over(dedup_window) < F.row_number().over(dedup_window)
        )
        .withColumns(
            {
                "delivery_count": F.dense_rank().over(load_window).cast("long"),
                "last_load_ts": F.max("load_ts").over(unbounded_window),
            }
        )
        .where(~F.col("is_copy") & (F.col("load_ts") == F.col("last_load_ts")))
        .select(*pos.columns, "delivery_count")
    )


def _latest_by_aggregate(pos: DataFrame) -> DataFrame:
    deduplicated = stage(pos.distinct()).withColumn("record", F.struct(*SALE_KEY))
    latest_loads = deduplicated.groupBy("record").agg(
        F.max("load_ts").alias("load_ts"),
        F.count_distinct("load_ts").alias("delivery_count"),
    )
    latest_records = lookup_join(
        deduplicated, latest_loads, ["record", "load_ts"], "inner"
    )
    return latest_records.select(*pos.columns, "delivery_count")


def pos_latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-of-sale rows with exact duplicates and superseded deliveries removed."""
    return keep_latest_deliveries(read_table(spark, data_dir, "pos"))
