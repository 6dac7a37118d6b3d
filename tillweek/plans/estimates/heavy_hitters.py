"""Find the most frequent retailer-product pairs in the feeds."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.columns import not_null
from tillweek.sources.inputs import read_table

MIN_SHARE = Fraction(2, 1000)


def find_heavy_hitters(pos: DataFrame, min_share: Fraction = MIN_SHARE) -> DataFrame:
    """Return the retailer-product pairs that account for at least ``min_share`` of the rows.

    Pair cardinality is low relative to the row count, so partial aggregates are small. Merging them
    is exact and runs in parallel, whereas frequent-item sketches all merge in one task.
    """
    valid_pos = pos.where(not_null("retlr_nm", "gtin"))
    pair_counts = valid_pos.groupBy("retlr_nm", "gtin").agg(
        F.count("*").alias("row_estimate")
    )
    with_total = pair_counts.withColumn(
        "total_rows", pair_counts.agg(F.sum("row_estimate")).scalar()
    )
    return with_total.where(
        F.col("row_estimate") * min_share.denominator
        >= F.col("total_rows") * min_share.numerator
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retailer-product pairs with at least 0.2% of all point-of-sale rows."""
    return find_heavy_hitters(read_table(spark, data_dir, "pos"))
