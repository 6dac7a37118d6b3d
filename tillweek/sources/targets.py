"""Full overwrites of folders and catalog tables that preserve the existing data on failure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillweek.sources.catalog_tables import replace_catalog_table
from tillweek.sources.inputs import is_table_name
from tillweek.sources.partitioned_folders import PartitionedFolder
from tillweek.sources.published import PublishedTable


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest published data from a folder or catalog table."""
    if is_table_name(target):
        return spark.table(target)
    folder = PartitionedFolder(spark, target)
    return (
        folder.read()
        if folder.partition_columns()
        else PublishedTable(spark, target).read()
    )


def publish(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``target`` with ``df`` and read the published data back.

    An existing target keeps its partitioning and file format. A new one is written as Parquet,
    partitioned by ``partition_by``. Errors propagate, and readers still see the previous data.
    """
    spark = df.sparkSession
    if is_table_name(target):
        replace_catalog_table(df, target, partition_by)
    else:
        folder = PartitionedFolder(spark, target)
        table = PublishedTable(spark, target)
        partition_cols = (
            [] if table.exists() else folder.partition_columns() or partition_by
        )
        if partition_cols:
            folder.replace(df, partition_cols)
        else:
            table.replace(df)
    return read_target(spark, target).select(df.columns)
