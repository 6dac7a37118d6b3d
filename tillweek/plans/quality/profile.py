"""Exact column statistics for profiling the inputs before a refresh."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.amounts import sum_or_zero
from tillweek.functions.text import is_not_blank
from tillweek.operators.layout import union_all, union_with_missing_columns
from tillweek.plans.summary.refresh import SummaryInputs


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, distinct and blank counts and string lengths for every column in ``tables``.

    Each column is scanned separately, which in a columnar format costs no more than one full scan.
    Columns of the same type are then unioned and counted by value, avoiding casts to string.
    """
    labels, dfs_by_type = [], defaultdict(list)
    for table_name, df in tables.items():
        for column, data_type in df.dtypes:
            column_index = F.lit(len(labels)).alias("column_nbr")
            dfs_by_type[data_type].append(
                df.select(column_index, F.col(column).alias("value"))
            )
            labels.append([table_name, column])
    counts = [
        _count_values(union_all(dfs), data_type)
        for data_type, dfs in dfs_by_type.items()
    ]
    # Add a placeholder row per column so that columns of empty tables still appear in the result.
    placeholders = spark.range(len(labels), numPartitions=1).toDF("column_nbr")
    label = F.lit(labels)[F.col("column_nbr").cast("int")]
    row_count = F.col("value_rows")
    text = F.col("text")
    return (
        union_with_missing_columns([*counts, placeholders])
        .groupBy("column_nbr")
        .agg(
            label[0].alias("table_nm"),
            label[1].alias("column_nm"),
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(F.when(F.col("is_null"), row_count)).alias("null_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
            sum_or_zero(F.when(~is_not_blank(text), row_count)).alias("blank_count"),
            F.min(F.length(text)).alias("min_length"),
            F.max(F.length(text)).alias("max_length"),
        )
        .drop("column_nbr")
    )


def _count_values(df: DataFrame, data_type: str) -> DataFrame:
    text = F.col("value") if data_type == "string" else F.lit(None).cast("string")
    return (
        df.groupBy("column_nbr", "value")
        .agg(F.count("*").alias("value_rows"))
        .select(
            "column_nbr",
            "value_rows",
            F.isnull("value").alias("is_null"),
            text.alias("text"),
        )
    )


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, blank and distinct counts and string lengths for every summary input column."""
    return profile_columns(spark, SummaryInputs.read(spark, data_dir)._asdict())
