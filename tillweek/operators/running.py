"""Ranks and running totals for groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillweek.functions.columns import ColumnOrName, fill_null
from tillweek.operators.hot_keys import MAX_ROWS_PER_KEY, find_hot_keys
from tillweek.sources.scratch import stage

_GROUP_COLUMN = "_group"
_SLICE_COLUMN = "_slice"
_ONE_COLUMN = "_one"


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Sequence[str] = (),
    max_group_rows: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Rank the rows of each group by ``order_by`` and compute running totals of ``measures``.

    Adds ``position`` (1-based, shared by ties) and ``group_rows``, and for each measure
    ``running_<measure>`` (ties included) and ``group_<measure>``. Measures must not be null.

    A window sorts each group in a single task, so it is used only if no group is too large.
    Otherwise the rows are range-partitioned into slices, each offset by the preceding totals.
    """
    staged = stage(df)
    if find_hot_keys(staged, group_by, max_group_rows) is None:
        return _running_totals_by_window(staged, group_by, order_by, measures)
    return _running_totals_by_slice(staged, group_by, order_by, measures)


def _running_totals_by_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Sequence[str],
) -> DataFrame:
    running_window = Window.partitionBy(*group_by).orderBy(*order_by)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = {
        "position": F.rank().over(running_window).cast("long"),
        "group_rows": F.count("*").over(full_window),
    }
    for name in measures:
        new_cols[f"running_{name}"] = F.sum(name).over(running_window)
        new_cols[f"group_{name}"] = F.sum(name).over(full_window)
    return df.withColumns(new_cols)


def _running_totals_by_slice(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Sequence[str],
) -> DataFrame:
    """Compute running totals over range partitions, staged so boundaries survive executor loss."""
    sliced = stage(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    ).withColumns({_GROUP_COLUMN: F.struct(*group_by), _ONE_COLUMN: F.lit(1)})
    output_names = {_ONE_COLUMN: ("position", "group_rows")}
    output_names |= {name: (f"running_{name}", f"group_{name}") for name in measures}
    adjusted_cols = []
    for name, (running, total) in output_names.items():
        adjusted_cols.append(
            (fill_null(f"_before_{name}", 0) + F.col(running)).alias(running)
        )
        adjusted_cols.append(F.coalesce(f"_all_{name}", total).alias(total))

    # Only a slice's first and last groups can span slices, so this has at most two rows per slice.
    offsets = F.broadcast(_totals_across_slices(sliced, list(output_names)))
    local_totals = _running_totals_by_window(
        sliced, [_GROUP_COLUMN, _SLICE_COLUMN], order_by, measures
    )
    return local_totals.join(offsets, [_GROUP_COLUMN, _SLICE_COLUMN], "left").select(
        *df.columns, *adjusted_cols
    )


def _totals_across_slices(sliced: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return totals over preceding slices and over all slices for groups that span several."""
    window = Window.partitionBy(_GROUP_COLUMN).orderBy(_SLICE_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sliced.groupBy(_GROUP_COLUMN, _SLICE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            _GROUP_COLUMN,
            _SLICE_COLUMN,
            F.count("*").over(full_window).alias("_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(F.sum(name).over(full_window).alias(f"_all_{name}") for name in measures),
        )
        .where(F.col("_slices") > 1)
    )
