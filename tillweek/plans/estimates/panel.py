"""Deterministic stratified sampling of stores for market-level projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.amounts import sum_amounts_or_zero
from tillweek.functions.columns import not_null
from tillweek.operators.running import with_running_totals
from tillweek.sources.inputs import read_table


def sample_store_panel(pos: DataFrame, sampling_interval: int = 10) -> DataFrame:
    """Sample ``1 / sampling_interval`` of each retailer's stores, rounded up.

    The sample weights sum to the retailer's store count. Stores are ordered by the MD5 hash of
    their store number, so the sample is deterministic.
    """
    store_key = ["retlr_nm", "sold_to_nbr"]
    store_sales = (
        pos.where(not_null(*store_key))
        .groupBy(*store_key)
        .agg(sum_amounts_or_zero("sale_val").alias("sale_val"))
        .withColumn("lot", F.md5("sold_to_nbr"))
    )
    panel_size = F.ceil(F.col("group_rows") / sampling_interval)
    weight = F.col("group_rows") / panel_size
    return (
        with_running_totals(store_sales, ["retlr_nm"], ["lot", "sold_to_nbr"])
        .where(F.col("position") <= panel_size)
        .select(
            *store_key,
            F.col("group_rows").alias("retailer_stores"),
            weight.alias("panel_weight"),
            "sale_val",
            (F.col("sale_val") * weight).alias("projected_val"),
        )
    )


def store_panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of each retailer's stores, with weights that project their sales to the market."""
    return sample_store_panel(read_table(spark, data_dir, "pos"))
