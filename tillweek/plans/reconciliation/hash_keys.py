"""Null and uniqueness checks for the summary's hash key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.amounts import sum_or_zero
from tillweek.functions.columns import fill_null
from tillweek.plans.summary.refresh import unpublished_summary


def audit_hash_keys(summary: DataFrame) -> DataFrame:
    """Count null and duplicate hash keys per section and feed."""
    hash_counts = summary.groupBy("sectn_nm", "src_nm", "hash_key").agg(
        F.count("*").alias("hash_rows"),
        F.count_if(F.col("fisc_wk_end_dt").isNull()).alias("null_date_rows"),
    )
    has_hash = F.col("hash_key").isNotNull()
    row_count = F.col("hash_rows")
    return hash_counts.groupBy("sectn_nm", "src_nm").agg(
        F.sum(row_count).alias("row_count"),
        sum_or_zero(F.when(~has_hash, row_count)).alias("null_hash_rows"),
        F.sum("null_date_rows").alias("null_date_rows"),
        F.count_if(has_hash).alias("distinct_hashes"),
        F.count_if(has_hash & (row_count > 1)).alias("shared_hashes"),
        fill_null(F.max(F.when(has_hash, row_count)), 0).alias("max_rows_per_hash"),
    )


def summary_hash_key_audit(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Report null and duplicate hash keys in the summary, to warn downstream consumers."""
    return audit_hash_keys(unpublished_summary(spark, data_dir, rules))
