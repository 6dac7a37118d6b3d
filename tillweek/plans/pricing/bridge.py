"""Price-volume-mix decomposition of each retailer's year-over-year sales change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.amounts import (
    TOTAL_TYPE,
    sum_amounts_or_zero,
    measure_sums,
    prorate,
    sum_or_zero,
)
from tillweek.functions.columns import not_null, positive
from tillweek.operators.year_ago import explode_current_and_year_ago
from tillweek.plans.selections import sum_priced_sales
from tillweek.sources.inputs import read_tables


def decompose_sales_change(pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """Split each retailer's year-over-year sales change into five effects that sum to it exactly.

    For barcodes sold in both years, the change is decomposed in three steps: scale last year's
    sales by total quantity (volume), value this year's quantities at last year's prices (mix), and
    then at this year's prices (price). Barcodes sold in only one year count as new or lost.
    """
    sales = sum_priced_sales(pos, calendar, ["retlr_nm", "gtin"], per="fisc_yr_pd")
    product_totals = (
        explode_current_and_year_ago(sales, "fisc_yr_pd", ["sale_val", "sale_qty"])
        .groupBy("retlr_nm", "fisc_yr_pd", "gtin")
        .agg(
            *measure_sums("sale_val", "sale_qty", "yr_ago_sale_val", "yr_ago_sale_qty")
        )
    )
    in_both_years = not_null("sale_val", "yr_ago_sale_val")
    sales_at_prior_price = prorate("yr_ago_sale_val", "sale_qty", "yr_ago_sale_qty")
    retailer_totals = product_totals.groupBy("retlr_nm", "fisc_yr_pd").agg(
        *measure_sums("sale_val", "yr_ago_sale_val"),
        sum_amounts_or_zero(F.when(in_both_years, F.col("sale_val"))).alias("kept_val"),
        sum_or_zero(F.when(in_both_years, F.col("sale_qty"))).alias("kept_qty"),
        sum_amounts_or_zero(F.when(in_both_years, F.col("yr_ago_sale_val"))).alias(
            "old_val"
        ),
        sum_or_zero(F.when(in_both_years, F.col("yr_ago_sale_qty"))).alias("old_qty"),
        sum_amounts_or_zero(F.when(in_both_years, sales_at_prior_price)).alias(
            "at_old_prices"
        ),
    )
    sales_at_prior_mix = F.when(
        positive("old_qty"), prorate("old_val", "kept_qty", "old_qty")
    ).otherwise(0)
    amounts = {
        "sale_val": F.col("sale_val"),
        "yr_ago_sale_val": F.col("yr_ago_sale_val"),
        "price_val": F.col("kept_val") - F.col("at_old_prices"),
        "volume_val": sales_at_prior_mix - F.col("old_val"),
        "mix_val": F.col("at_old_prices") - sales_at_prior_mix,
        "new_val": F.col("sale_val") - F.col("kept_val"),
        "lost_val": F.col("old_val") - F.col("yr_ago_sale_val"),
    }
    return retailer_totals.where(in_both_years).select(
        "retlr_nm",
        "fisc_yr_pd",
        *(value.cast(TOTAL_TYPE).alias(c) for c, value in amounts.items()),
    )


def price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each retailer's year-over-year change into price, volume, mix, new and lost sales."""
    return decompose_sales_change(*read_tables(spark, data_dir, "pos", "calendar"))
