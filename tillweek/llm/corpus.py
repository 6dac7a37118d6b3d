"""Read corpus tables and build document keys that handle null or duplicate IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.operators.joins import estimate_size_bytes
from tillweek.sources.inputs import input_path

# Composite key that identifies a document. Also used as the sort key.
DOCUMENT_KEY = ("doc", "variant")

_NULL_ID_SENTINEL = 2**63 - 1
_SMALL_TABLE_BYTES_PER_CORE = 16 * 1024**2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table from a data directory.

    Small tables with fewer files than cores are repartitioned to use all cores.
    """
    df = spark.read.parquet(input_path(data_dir, name))
    num_cores = spark.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < num_cores * _SMALL_TABLE_BYTES_PER_CORE
    return (
        df.repartition(num_cores)
        if is_small and len(df.inputFiles()) < num_cores
        else df
    )


def document_key_columns() -> list[Column]:
    """Build the non-null ``DOCUMENT_KEY`` columns: the ID (null IDs sort last) and a text hash."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("doc"),
        F.xxhash64("text", F.col("doc_id").isNull()).alias("variant"),
    ]


def nest_with_document_key(documents: DataFrame) -> DataFrame:
    """Add ``DOCUMENT_KEY`` and nest input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*document_key_columns(), F.struct("*").alias("row"))


def join_by_document(
    wide_df: DataFrame, narrow_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a wide table to a narrow table that has at most one row per ``DOCUMENT_KEY``.

    The narrow table grows with the corpus, so it is neither broadcast nor replicated. A shuffle
    hash join avoids sorting the wide rows, and adaptive query execution splits partitions skewed
    by duplicate rows.
    """
    return wide_df.join(narrow_df.hint("shuffle_hash"), list(DOCUMENT_KEY), how)
