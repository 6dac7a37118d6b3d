"""Overwrite a Hive-style (``column=value``) Parquet directory, keeping it readable by any tool.

New data is first written to a hidden staging directory. Its top-level partitions are then swapped
with the old ones, which are kept in a hidden ``_superseded-`` directory until housekeeping expires
them. A reader that lists the directory during the renames can miss a partition. If any rename
fails, all are rolled back. On an object store, where a rename is a copy, prefer a catalog table.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillweek.session import WRITE_SETTINGS, default_settings
from tillweek.sources.storage import StoragePath

# Stores the schema and partition columns so they are known even when the table is empty.
_LAYOUT_FILE = "_layout.json"


class PartitionedFolder:
    """A Parquet directory in the layout written by Spark's ``partitionBy``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = StoragePath(spark, path)

    def partition_columns(self) -> list[str]:
        """Return the partition columns, or an empty list if this is not a partitioned directory."""
        if layout := self._layout():
            return layout["partition_by"]
        columns, directory = [], self._root
        while partitions := _list_partitions(directory):
            columns.append(partitions[0].partition("=")[0])
            directory = directory / partitions[0]
        return columns

    def read(self) -> DataFrame:
        """Read all partitions."""
        if not (layout := self._layout()):
            return self._spark.read.parquet(str(self._root))
        schema = StructType.fromJson(layout["schema"])
        return (
            self._spark.read.schema(schema)
            .parquet(str(self._root))
            .select(schema.names)
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite all partitions with ``df``, removing any for which it has no rows."""
        root = self._root
        staging_dir = root.new_folder("_draft")
        backup_dir = root.new_folder("_superseded")
        layout = {"partition_by": list(partition_by), "schema": df.schema.jsonValue()}
        try:
            with default_settings(df.sparkSession, WRITE_SETTINGS):
                df.write.parquet(str(staging_dir), partitionBy=list(partition_by))
            (staging_dir / _LAYOUT_FILE).create_text(json.dumps(layout))
            with ExitStack() as rollback:
                for source, destination in ((root, backup_dir), (staging_dir, root)):
                    for name in (
                        _list_partitions(source)
                        + [_LAYOUT_FILE] * (source / _LAYOUT_FILE).exists()
                    ):
                        (source / name).move_to(destination / name)
                        rollback.callback((destination / name).move_to, source / name)
                rollback.pop_all()
        finally:
            staging_dir.remove()

    def _layout(self) -> dict | None:
        file = self._root / _LAYOUT_FILE
        return json.loads(file.read_text()) if file.exists() else None


def _list_partitions(directory: StoragePath) -> list[str]:
    return [name for name in directory.names() if "=" in name]
