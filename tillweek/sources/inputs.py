"""Read the input tables with their declared schemas."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillweek.operators.layout import conform_to_schema
from tillweek.session import run_concurrently
from tillweek.sources.schemas import INPUT_SCHEMAS, OPTIONAL_COLUMNS

# Process a backlog in micro-batches of about this size per core, so a failure loses little work.
BATCH_BYTES_PER_CORE = 512 * 1024**2

_TABLE_NAME = re.compile(r"\w+(\.\w+){0,2}")


def is_table_name(location: str) -> bool:
    """Return True for ``table`` or ``schema.table``, and False for a path such as ``./table``."""
    return bool(_TABLE_NAME.fullmatch(location)) and not location.endswith(".parquet")


def read_input(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read the input ``name`` from a catalog table, or from a Parquet file or directory.

    Columns are cast to their declared types where that is safe, and extra columns are dropped.

    Raises:
        ValueError: If a required column is missing, which would otherwise be read as all null.
    """
    df = (
        spark.table(location)
        if is_table_name(location)
        else spark.read.parquet(location)
    )
    return conform_to_schema(
        df, INPUT_SCHEMAS[name], dict.fromkeys(OPTIONAL_COLUMNS.get(name, ()))
    )


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input ``name`` in ``data_dir``. It may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input from ``data_dir``, assuming its files match the declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several inputs from ``data_dir``, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_validated_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read several inputs with ``read_input``'s schema checks, for jobs that overwrite a target."""
    read_jobs = (
        partial(read_input, spark, name, input_path(data_dir, name)) for name in names
    )
    return run_concurrently(spark, *read_jobs)


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a file stream reader with bounded micro-batches, scaled to the cluster by default."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    batch_bytes = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)
