"""Size shuffle partitions by row count.

Adaptive query execution sizes partitions by compressed bytes and never exceeds the session's count.
Sales rows are many times larger in a hash table or a sort, so those tasks spill on large inputs.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import SparkSession

from tillweek.session import get_shuffle_partitions

# Approximate uncompressed size of a sales row.
ROW_BYTES = 100


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Estimate how many partitions of the advisory size the uncompressed rows need."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return max(ceil(num_rows * ROW_BYTES / to_bytes(advisory_size)), 1)


def usual_tasks(spark: SparkSession) -> int:
    """Return a sizeable shuffle's baseline task count, up to which sizing can be left to Spark."""
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
