"""Unit price outlier detection, to catch errors such as misplaced decimal points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.amounts import from_cents, unit_price_cents
from tillweek.functions.columns import not_null, positive
from tillweek.operators.joins import lookup_join
from tillweek.operators.quantiles import histogram, percentile_of
from tillweek.sources.inputs import read_table
from tillweek.sources.scratch import stage


def flag_price_outliers(pos: DataFrame, factor: int = 4) -> DataFrame:
    """Return rows priced more than ``factor`` times above or below their barcode's exact median."""
    columns = [
        "src_nm",
        "fisc_dt",
        "retlr_nm",
        "sold_to_nbr",
        "gtin",
        "sale_val",
        "sale_qty",
    ]
    priced_sales = pos.where(
        not_null("gtin") & positive("sale_val", "sale_qty")
    ).select(*columns, unit_price_cents("sale_val", "sale_qty").alias("cents"))
    prices = histogram(priced_sales, ["gtin"], "cents")
    medians = stage(
        prices.groupBy("gtin").agg(percentile_of("cents", 50).alias("median_cents"))
    )
    price = F.col("cents")
    median = F.col("median_cents")
    return (
        lookup_join(priced_sales, medians, "gtin", "inner")
        .where((price > median * factor) | (price * factor < median))
        .select(
            *columns,
            from_cents(price).alias("unit_price"),
            from_cents(median).alias("median_price"),
            F.when(price > median, "high").otherwise("low").alias("outlier_cd"),
        )
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales rows priced above four times, or below a quarter of, the product's median."""
    return flag_price_outliers(read_table(spark, data_dir, "pos"))
