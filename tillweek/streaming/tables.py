"""Target tables maintained by streaming queries.

A table and its checkpoint share one folder, which ``read_target`` reads like any other target:
after every batch it holds exactly the current result. Each commit records its batch ID, and a
committed batch that Spark replays after a restart is skipped, giving exactly-once writes.

Rows can arrive months late and none may be dropped, so these queries do not use watermarks.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillweek.functions.columns import fill_null
from tillweek.functions.fiscal import week_index
from tillweek.operators.changes import get_latest_per_key
from tillweek.session import default_settings
from tillweek.sources.published import PublishedTable
from tillweek.sources.scratch import stage, temporary_stages

# Stored rows are looked up by partition, so this must not change for an existing table.
WEEKS_PER_PART = 4

# Keep aggregation state on executor disk instead of the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def part_by_date(date_col: str, weeks: int = WEEKS_PER_PART) -> Column:
    """Map dates to partitions of ``weeks`` weeks, and null dates to ``other``."""
    return fill_null(F.floor(week_index(date_col) / weeks).cast("string"), "other")


def part_by_stated_week(weeks: int = WEEKS_PER_PART) -> Column:
    """Map ``fisc_yr_wk`` to partitions of ``weeks`` weeks, and malformed keys to ``other``."""
    is_valid_key = F.col("fisc_yr_wk").rlike(r"\A20\d\d0[0-5]\d\z")
    week_bucket = F.floor(F.col("fisc_yr_wk").try_cast("int") / weeks)
    return F.when(is_valid_key, week_bucket.cast("string")).otherwise("other")


def collect_distinct_parts(df: DataFrame, part: Column) -> set[str]:
    """Collect the distinct partition names in ``df``."""
    return {name for (name,) in df.select(part).distinct().collect()}


class StreamingTable(ABC):
    """Base class for a streaming query and its target table."""

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, stream_df: DataFrame, folder: str) -> None:
        self._stream = stream_df
        self._checkpoint = f"{folder}/checkpoint"
        self._table = PublishedTable(stream_df.sparkSession, folder)

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the query, for example with ``processingTime="5 minutes"``.

        The number of state partitions is fixed on the first run: ``spark.sql.shuffle.partitions``
        if the session sets it, otherwise one per core.
        """
        spark = self._stream.sparkSession
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        writer = self._stream.writeStream.outputMode(self.output_mode).trigger(
            **trigger
        )
        with default_settings(spark, {**shuffle_conf, **self.settings}):
            return writer.foreachBatch(self.write_batch).start(
                checkpointLocation=self._checkpoint
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        if self._table.exists():
            return self._table.read()
        empty_df = self._stream.sparkSession.createDataFrame([], self._stream.schema)
        return self._shown(self._prepare(empty_df))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless it has already been committed."""
        if self._table.latest().notes.get("batch", -1) >= batch_id:
            # Streaming state is only updated when the batch is consumed, so run a no-op write.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with temporary_stages():
            self._store(self._prepare(batch_df), batch_id)

    @abstractmethod
    def _store(self, df: DataFrame, batch_id: int) -> None:
        """Commit a prepared batch, recording its ID under ``batch`` in the commit notes."""

    def _prepare(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch before it is stored."""
        return batch_df

    def _shown(self, df: DataFrame) -> DataFrame:
        """Convert prepared rows to the output exposed to readers."""
        return df


class SnapshotTable(StreamingTable):
    """A table overwritten by each batch, for aggregates that stay small at any input volume."""

    output_mode = "complete"

    def _store(self, df: DataFrame, batch_id: int) -> None:
        self._table.replace(df, notes={"batch": batch_id})


class MergedTable(StreamingTable):
    """A partitioned table where each batch reads, merges and rewrites only affected partitions.

    ``part`` gives the partition of a prepared row, and must be the same for all rows of a key.
    """

    def __init__(self, stream_df: DataFrame, folder: str, part: Column) -> None:
        super().__init__(stream_df, folder)
        self._part = part

    def _store(self, df: DataFrame, batch_id: int) -> None:
        affected_parts: set[str] = set()
        if self._table.exists():
            df = stage(df)
            affected_parts = collect_distinct_parts(df, self._part)
            df = self._merge(df.unionByName(self._earlier(affected_parts)))
        self._table.put(
            self._shown(df),
            self._part,
            affected_parts,
            {"batch": batch_id},
            gather=True,
        )

    def _earlier(self, parts: set[str]) -> DataFrame:
        """Read the existing rows of these partitions, with the schema of a prepared batch."""
        return self._table.read_parts(parts)

    @abstractmethod
    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge existing and new rows, preserving the schema."""


class TotalsTable(MergedTable):
    """The result of a streaming aggregation by ``key``. Each batch upserts the changed groups."""

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self, totals: DataFrame, key: Sequence[str], folder: str, part: Column
    ) -> None:
        super().__init__(totals, folder, part)
        self._key = key

    def _prepare(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn("is_new", F.lit(True))

    def _earlier(self, parts: set[str]) -> DataFrame:
        return super()._earlier(parts).withColumn("is_new", F.lit(False))

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self._key, ["is_new"])

    def _shown(self, df: DataFrame) -> DataFrame:
        return df.drop("is_new")
