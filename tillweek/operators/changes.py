"""Apply a change data capture (CDC) log whose entries may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillweek.functions.columns import not_null
from tillweek.operators.joins import selective_anti_join
from tillweek.operators.layout import union_with_missing_columns

UPSERT = "U"
DELETE = "D"


class ChangeLog(NamedTuple):
    """Column specification for a change log, where ``op_cd`` holds each entry's operation.

    Attributes:
        key: Key columns that identify a record.
        columns: All columns of a record.
        effective: Column holding the entry's effective time.
        entry_id: Unique numeric ID column, also used to break ties on effective time.
    """

    key: tuple[str, ...]
    columns: tuple[str, ...]
    effective: str
    entry_id: str


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, with partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_latest.*")
        .select(df.columns)
    )


def filter_valid_changes(changes: DataFrame, spec: ChangeLog) -> DataFrame:
    """Keep entries with non-null key columns, an effective time and a known operation."""
    return changes.where(
        not_null(*spec.key, spec.effective) & F.col("op_cd").isin(UPSERT, DELETE)
    )


def get_latest_changes(changes: DataFrame, spec: ChangeLog) -> DataFrame:
    """Return the latest valid change for each key, including deletes."""
    return get_latest_per_key(
        filter_valid_changes(changes, spec), spec.key, [spec.effective, spec.entry_id]
    )


def apply_changes(
    target_df: DataFrame, changes: DataFrame, spec: ChangeLog
) -> DataFrame:
    """Apply the latest change per key, leaving one row for an upsert and none for a delete.

    Other records are preserved, including duplicates and null keys. Upserted rows retain their
    entry ID, so reapplying the same log is idempotent.
    """
    columns = [*spec.columns, spec.entry_id]
    current_df = target_df.select(
        [name for name in columns if name in target_df.columns]
    )
    changed_keys = filter_valid_changes(changes, spec).select(*spec.key).distinct()
    unchanged_df = selective_anti_join(current_df, changed_keys)
    upserts = (
        get_latest_changes(changes, spec)
        .where(F.col("op_cd") == UPSERT)
        .select(columns)
    )
    return union_with_missing_columns([unchanged_df, upserts]).select(columns)
