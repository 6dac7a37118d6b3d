"""Atomic publishing of versioned tables.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failed job leaves
readers with no data. Here every write goes to a new folder, and a small commit file, written last,
lists the folders that make up the current version::

    summary/_commits/00000002.json
    summary/data-5f0c.../part-00000-....parquet

Uncommitted folders are ignored, so an interrupted job needs no cleanup. Old versions are never
deleted, as readers may still be using them; ``superseded_folders`` lists what a retention job can
expire. Commit files must not be deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.types import StructType

from tillweek.session import WRITE_SETTINGS, get_parquet_codec, default_settings
from tillweek.sources.storage import StoragePath

WHOLE_TABLE_PART = "all"

_DATA_PREFIX = "data"
_PART_COLUMN = "part"


@dataclass(frozen=True)
class Commit:
    """Metadata for one published version of a table.

    Attributes:
        version: Commit number, starting at 1; 0 means the table has never been published.
        folders: The folder of each partition, relative to the table root.
        schema: The table schema, in Spark's JSON format.
        notes: Writer metadata committed with the data, such as job progress.
    """

    version: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    schema: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class PublishedTable:
    """A Parquet table of named partitions ("parts"), such as periods, snapshots or loads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = StoragePath(spark, path)

    def latest(self) -> Commit:
        """Return the latest commit.

        Versions are consecutive, so an exponential search finds it without a directory listing.
        """
        version, step = 0, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return (
            Commit(**json.loads(self._commit_file(version).read_text()))
            if version
            else Commit()
        )

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been published."""
        return self.latest().version > 0

    def parts(self) -> dict[str, str]:
        """Return the full path of each current partition, for tools that read files directly."""
        return self._paths(self.latest())

    def read(self, *parts: str, at: Commit | None = None) -> DataFrame:
        """Read the given partitions (default: all) as of commit ``at`` (default: latest)."""
        commit = at or self.latest()
        return self.read_parts(parts or commit.folders, commit)

    def read_parts(self, parts: Collection[str], at: Commit | None = None) -> DataFrame:
        """Read the given partitions, skipping missing ones. An empty ``parts`` returns no rows."""
        commit = at or self.latest()
        if not commit.version:
            raise FileNotFoundError(f"Nothing has been published to {self._root}")
        schema = StructType.fromJson(commit.schema)
        paths = [path for part, path in self._paths(commit).items() if part in parts]
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._reader().schema(schema).load(paths)

    def replace(
        self,
        df: DataFrame,
        part: str | Column = WHOLE_TABLE_PART,
        notes: Mapping[str, Any] | None = None,
    ) -> Commit:
        """Overwrite the whole table with ``df``, even if it is empty.

        ``part`` is a single partition name, or an expression that gives each row's partition.
        """
        previous = self.latest()
        return self._commit(
            previous, self._write(df, part), df.schema, dict(notes or {})
        )

    def put(
        self,
        df: DataFrame,
        part: str | Column,
        replacing: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
        gather: bool = False,
    ) -> Commit:
        """Add or overwrite the partitions present in ``df``, leaving the others unchanged.

        Partitions in ``replacing`` are dropped unless ``df`` repopulates them. With ``gather``,
        rows are rebalanced first to avoid small files while still splitting large partitions.
        """
        previous, dropped = self.latest(), set(replacing)
        retained = {
            name: path for name, path in previous.folders.items() if name not in dropped
        }
        notes = {**previous.notes, **(notes or {})}
        return self._commit(
            previous, retained | self._write(df, part, gather), df.schema, notes
        )

    def superseded_folders(self) -> list[str]:
        """List data folders the latest commit does not reference. Do not call during a write."""
        referenced = {folder.split("/")[0] for folder in self.latest().folders.values()}
        names = (
            name for name in self._root.names() if name.startswith(f"{_DATA_PREFIX}-")
        )
        return [f"{self._root}/{name}" for name in names if name not in referenced]

    def _reader(self) -> DataFrameReader:
        return self._spark.read.format("parquet")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet").option(
            "compression", get_parquet_codec(df.sparkSession)
        )

    def _commit_file(self, version: int) -> StoragePath:
        return self._root / f"_commits/{version:08d}.json"

    def _paths(self, commit: Commit) -> dict[str, str]:
        return {
            part: f"{self._root}/{folder}" for part, folder in commit.folders.items()
        }

    def _write(
        self, df: DataFrame, part: str | Column, gather: bool = False
    ) -> dict[str, str]:
        folder = self._root.new_folder(_DATA_PREFIX)
        name = str(folder).rpartition("/")[2]
        if isinstance(part, str):
            writer = self._writer(df)
        else:
            output_df = df.withColumn(_PART_COLUMN, part)
            output_df = (
                output_df.hint("rebalance", _PART_COLUMN) if gather else output_df
            )
            writer = self._writer(output_df).partitionBy(_PART_COLUMN)
        try:
            with default_settings(df.sparkSession, WRITE_SETTINGS):
                writer.save(str(folder))
        except Exception:
            folder.remove()
            raise
        if isinstance(part, str):
            return {part: name}
        prefix = f"{_PART_COLUMN}="
        children = (child for child in folder.names() if child.startswith(prefix))
        return {
            unquote(child.removeprefix(prefix)): f"{name}/{child}" for child in children
        }

    def _commit(
        self,
        previous: Commit,
        folders: dict[str, str],
        schema: StructType,
        notes: dict[str, Any],
    ) -> Commit:
        commit = Commit(previous.version + 1, folders, schema.jsonValue(), notes)
        self._commit_file(commit.version).create_text(json.dumps(asdict(commit)))
        return commit
