"""Staging of intermediate results on shared storage, so they survive executor loss.

A staged result belongs to the innermost enclosing ``temporary_stages`` block and is deleted when
that block exits. Outside any block it is kept until the Spark application ends, because a
DataFrame returned to the caller may still read it.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillweek.sources.storage import ManagedFolder, StoragePath

_LOCAL_MASTER_PATTERN = re.compile(r"local(-cluster)?(\[.*\])?")

_staged_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_current_scope: ContextVar[StageScope | None] = ContextVar("stage_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not _LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the Spark application ends."""
    return str(_create_managed_folder(spark, purpose))


def _create_managed_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    folder = StoragePath(spark, get_checkpoint_dir(spark)).new_folder(
        f"tillweek-{purpose}"
    )
    folder.remove_at_exit()
    return folder


class StageScope:
    """Tracks the staging folders owned by one ``temporary_stages`` block."""

    def __init__(self, outer: StageScope | None) -> None:
        self._outer = outer
        self.folders: list[ManagedFolder] = []

    def keep(self, staged_df: DataFrame) -> DataFrame:
        """Move a staged DataFrame to the enclosing scope so that it outlives this block."""
        self.folders.remove(_staged_folders[staged_df])
        if self._outer:
            self._outer.folders.append(_staged_folders[staged_df])
        return staged_df


@contextmanager
def temporary_stages() -> Iterator[StageScope]:
    """Delete the data staged within the block on exit, even if an exception is raised."""
    scope = StageScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for folder in scope.folders:
            folder.remove()


def stage(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Eagerly materialize ``df`` to a scratch folder and read it back.

    This avoids recomputation for multiple consumers and truncates lineage in loops. Unlike a
    checkpoint, the result has accurate size statistics for join planning.
    """
    spark = df.sparkSession
    folder = _create_managed_folder(spark, "stage")
    if scope := _current_scope.get():
        scope.folders.append(folder)
    df.write.parquet(f"{folder}/rows", compression=codec)
    staged_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _staged_folders[staged_df] = folder
    return staged_df


def release(staged_df: DataFrame) -> None:
    """Delete a staged DataFrame's files immediately. It must not be read afterwards."""
    _staged_folders[staged_df].remove()


def restage(
    staged_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run one iteration: stage ``transform(staged_df)``, then release input and intermediates."""
    with temporary_stages() as scope:
        result_df = scope.keep(stage(transform(staged_df)))
    release(staged_df)
    return result_df
