"""Year-over-year comparisons without a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillweek.functions.columns import ColumnOrName, as_column
from tillweek.functions.fiscal import KEY_YEAR_STEP, key_number


def with_year_ago(
    df: DataFrame,
    series_cols: Sequence[str],
    key: ColumnOrName,
    measures: Sequence[str],
) -> DataFrame:
    """Add ``yr_ago_<measure>`` columns. Rows must be unique by series and numeric fiscal ``key``.

    Values are null where the series has no row a year earlier. Each window holds one row per year.
    """
    key = as_column(key)
    window = Window.partitionBy(*series_cols, "_number").orderBy("_key")
    keyed = df.withColumns({"_key": key, "_number": key_number(key)})
    has_prior_year = F.lag("_key").over(window) == F.col("_key") - KEY_YEAR_STEP
    year_ago_cols = {
        f"yr_ago_{name}": F.when(has_prior_year, F.lag(name).over(window))
        for name in measures
    }
    return keyed.withColumns(year_ago_cols).drop("_key", "_number")


def explode_current_and_year_ago(
    df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Emit each row twice: under its own numeric fiscal ``key`` and under the next year's.

    The second copy has ``is_current`` false and holds its values in ``yr_ago_<measure>``. Grouping
    the result by ``key`` acts as a full outer join of the two years, in a single shuffle.
    """
    is_current = F.col("is_current")
    shifted_key = F.when(is_current, F.col(key)).otherwise(F.col(key) + KEY_YEAR_STEP)
    exploded = df.withColumn("is_current", F.explode(F.lit([True, False])))
    return exploded.withColumns(
        {key: shifted_key, **split_by_year(is_current, measures)}
    )


def split_by_year(is_current: Column, measures: Sequence[str]) -> dict[str, Column]:
    """Return columns that keep current values in place and move others to ``yr_ago_<measure>``."""
    current_cols = {name: F.when(is_current, F.col(name)) for name in measures}
    return current_cols | {
        f"yr_ago_{name}": F.when(~is_current, F.col(name)) for name in measures
    }
