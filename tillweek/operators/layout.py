"""Helpers for conforming, combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillweek.functions.columns import any_of


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select columns by name, then reorder and cast them to match ``schema``.

    Columns missing from ``df`` are filled from ``defaults``. Raises ValueError if there is none.
    """
    present = {name.lower() for name in df.columns}
    missing = [name for name in schema.names if name.lower() not in present]
    if missing_required := [name for name in missing if name not in (defaults or {})]:
        raise ValueError(f"Missing columns: {', '.join(missing_required)}")
    return with_constants(df, **{name: defaults[name] for name in missing}).to(schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_missing_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    """Like ``union_all``, but fill missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_constants(df: DataFrame, **values: object) -> DataFrame:
    """Add a constant column for each keyword argument."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def explode_by_conditions(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's label in ``label_col``.

    This unions overlapping selections in a single scan, with their combined filter pushed down.
    """
    matches = any_of(
        (F.col(label_col) == label) & condition
        for label, condition in conditions.items()
    )
    candidates = df.where(any_of(conditions.values()))
    return candidates.withColumn(label_col, F.explode(F.lit(list(conditions)))).where(
        matches
    )
