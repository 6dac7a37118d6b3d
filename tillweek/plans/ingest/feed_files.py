"""Load pipe-delimited feed files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.columns import any_of, first_matching_label, not_null
from tillweek.functions.text import trim_to_null
from tillweek.plans.ingest.quarantine import ACCEPTED, QUARANTINE
from tillweek.sources.inputs import build_stream_reader
from tillweek.sources.published import PublishedTable
from tillweek.sources.schemas import INPUT_SCHEMAS, SALE_COLUMNS

HEADER_PREFIX = "src_nm|"
REQUIRED_FIELDS = ("src_nm", "fisc_dt", "sold_to_nbr", "gtin")

# Accepted formats for dates and measures.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_INTEGER_PATTERN = r"\A-?\d{1,16}\z"
_AMOUNT_PATTERN = r"\A-?\d{1,16}(?:\.\d{1,2})?\z"
_MEASURE_PATTERNS = {
    "sale_val": _AMOUNT_PATTERN,
    "sale_qty": _INTEGER_PATTERN,
    "sale_vol_lb_val": _AMOUNT_PATTERN,
}


class LoadedFeeds(NamedTuple):
    """Accepted typed rows, and quarantined lines with their reject reason and source file."""

    accepted: DataFrame
    quarantine: DataFrame


def _reject_reason() -> Column:
    raw_date = F.col("fisc_dt")
    malformed_conditions = (
        ~F.col(name).rlike(pattern) for name, pattern in _MEASURE_PATTERNS.items()
    )
    return first_matching_label(
        [
            ("field_count", F.size("fields") != len(SALE_COLUMNS)),
            ("missing_key", ~not_null(*REQUIRED_FIELDS)),
            (
                "bad_date",
                ~raw_date.rlike(_DATE_PATTERN) | raw_date.try_cast("date").isNull(),
            ),
            ("bad_number", any_of(malformed_conditions)),
        ]
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Split ``line`` into ten trimmed string columns and add ``reject_reason`` (null if valid).

    Empty lines and headers are skipped anywhere in the input. Quotes are treated as literals.
    """
    line = F.col("line")
    fields = {
        name: trim_to_null(F.get("fields", i)) for i, name in enumerate(SALE_COLUMNS)
    }
    return (
        lines.where((line != "") & ~line.startswith(HEADER_PREFIX))
        .withColumn("fields", F.split(line, r"\|"))
        .withColumns(fields)
        .withColumn("reject_reason", _reject_reason())
        .drop("fields")
    )


def parse_split_lines(split_df: DataFrame) -> LoadedFeeds:
    """Cast the valid rows from ``split_lines`` and return the rejected lines separately."""
    is_valid = F.col("reject_reason").isNull()
    schema = INPUT_SCHEMAS["pos"]
    typed_cols = [F.col(name).cast(schema[name].dataType) for name in SALE_COLUMNS]
    quarantine_cols = [
        "reject_reason",
        F.col("line").alias("rejected_line"),
        "file_path",
    ]
    return LoadedFeeds(
        split_df.where(is_valid).select(typed_cols),
        split_df.where(~is_valid).select(quarantine_cols),
    )


def load_feed_files(spark: SparkSession, landing_dir: str, target: str) -> LoadedFeeds:
    """Load new UTF-8 files from ``landing_dir`` into ``target`` and return its full contents.

    The streaming checkpoint tracks the files in each batch, and a batch replayed after a restart
    overwrites its own partition in both tables, so every line is stored exactly once.
    """
    tables = [
        PublishedTable(spark, f"{target}/{name}") for name in (ACCEPTED, QUARANTINE)
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        split_df = split_lines(batch_df).persist()
        try:
            for table, df in zip(tables, parse_split_lines(split_df), strict=True):
                table.put(df, f"batch-{batch_id}")
        finally:
            split_df.unpersist()

    file_stream = (
        build_stream_reader(spark).option("recursiveFileLookup", True).text(landing_dir)
    )
    lines = file_stream.select(F.col("value").alias("line"), "_metadata.file_path")
    writer = lines.writeStream.foreachBatch(write_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=f"{target}/checkpoint").awaitTermination()
    if not all(table.exists() for table in tables):
        return parse_split_lines(split_lines(spark.createDataFrame([], lines.schema)))
    return LoadedFeeds(*(table.read() for table in tables))
