"""Streaming readers for Parquet inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillweek.sources.inputs import build_stream_reader, input_path
from tillweek.sources.schemas import INPUT_SCHEMAS
from tillweek.sources.storage import StoragePath


def read_stream(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the input table ``name`` from a landing folder or a single file."""
    reader = build_stream_reader(spark, files_per_batch).schema(INPUT_SCHEMAS[name])
    if StoragePath(spark, path).is_file():
        # The file source only accepts folders and globs, so braces turn the file name into a glob.
        folder, slash, file_name = path.rpartition("/")
        path = f"{folder}{slash}{{{file_name}}}"
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the input table ``name`` from ``data_dir``."""
    return read_stream(spark, name, input_path(data_dir, name))
