"""Helpers for running NumPy code in Spark tasks on size-limited Arrow batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillweek.llm.arrays import find_run_starts
from tillweek.session import default_settings
from tillweek.sources.scratch import StageScope, create_scratch_folder, temporary_stages
from tillweek.sources.storage import StoragePath

# Intermediate arrays are tens of times the input size and are fastest when they fit in CPU cache.
SLICE_BYTES = 2 * 1024**2

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Clean up shuffle files, which are no longer needed once a result is staged. Use a shuffled hash
# join to avoid sorting when every partition of one side is small enough for a hash table.
_SESSION_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# One Arrow array, NumPy array or list per output column, in schema order.
Columns = Sequence[pa.Array | np.ndarray | list]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def _prepare_session(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, and ship the library to executors."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, SLICE_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was loaded from an archive."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = (
            StoragePath(spark, create_scratch_folder(spark, "code"))
            / f"{package_dir.name}-code.zip"
        )
        path.create(buffer.getvalue())
        sc.addPyFile(path.qualified())
        _shipped_app_ids.add(sc.applicationId)


@contextmanager
def working_stages(spark: SparkSession) -> Iterator[StageScope]:
    """Open a ``temporary_stages`` scope that deletes shuffle files once their result is staged."""
    with default_settings(spark, _SESSION_CONF), temporary_stages() as stages:
        yield stages


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **inputs: Column,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF that returns one value per row.

    Only ``inputs`` are serialised to Python. The UDF is marked non-deterministic so that a
    downstream filter on its result does not evaluate it twice.
    """
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _split_batch(pa.RecordBatch.from_struct_array(batch)):
                yield _to_record_batch(compute(chunk), arrow_schema).to_struct_array()

    input_struct = F.struct(*(column.alias(name) for name, column in inputs.items()))
    temp_col = spark_schema.names[0]
    computed_df = df.withColumn(
        temp_col,
        F.arrow_udf(process_batches, spark_schema).asNondeterministic()(input_struct),
    )
    return computed_df.withColumns(
        {name: F.col(temp_col)[name] for name in spark_schema.names}
    )


def map_slices(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Map each size-limited batch of ``df`` to zero or more output rows."""
    return map_partitions(
        df,
        lambda chunks: (columns for chunk in chunks for columns in compute(chunk)),
        schema,
    )


def map_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's size-limited batches, in order, to zero or more output rows."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``compute`` with batches of complete, sorted groups and each group's start index.

    Keys must be non-null integers. The caller must ensure that group sizes are bounded.
    """

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_starts(*(batch[key].to_numpy() for key in keys))

    def process_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for chunk in chunks:
            batch = pa.concat_batches([*pending, chunk])
            group_starts = find_group_starts(batch)
            if len(group_starts) > 1:
                yield from compute(batch.slice(0, group_starts[-1]), group_starts[:-1])
            pending = [batch.slice(group_starts[-1])]
        for batch in pending:
            yield from compute(batch, find_group_starts(batch))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
