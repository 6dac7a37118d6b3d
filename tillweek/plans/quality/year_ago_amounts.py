"""Validation of the ledger's stated year-ago amounts against its prior-year postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.functions.amounts import TOTAL_TYPE, sum_amounts_or_zero
from tillweek.functions.columns import not_null, fill_null
from tillweek.plans.selections import select_elapsed_postings
from tillweek.sources.inputs import read_table


def check_year_ago_amounts(ledger: DataFrame) -> DataFrame:
    """Find year-ago amount mismatches by account, category, measure and period.

    A year is checked only if the ledger has elapsed postings in the prior year.
    """
    series_keys = ["plan_to_nbr", "catg_nm", "meas_nm"]
    postings = select_elapsed_postings(ledger).where(not_null("fisc_yr", "fisc_pd"))
    posted_years = postings.agg(F.collect_set("fisc_yr")).scalar()
    year_ago_window = (
        Window.partitionBy(*series_keys, "fisc_pd")
        .orderBy("fisc_yr")
        .rangeBetween(-1, -1)
    )
    return (
        postings.groupBy(*series_keys, "fisc_yr", "fisc_pd")
        .agg(
            sum_amounts_or_zero("yr_ago_amount").alias("stated_val"),
            sum_amounts_or_zero("amount").alias("amount"),
        )
        .withColumn("posted_val", fill_null(F.first("amount").over(year_ago_window), 0))
        .withColumn(
            "diff_val", (F.col("stated_val") - F.col("posted_val")).cast(TOTAL_TYPE)
        )
        .where(
            F.array_contains(posted_years, F.col("fisc_yr") - 1)
            & (F.col("diff_val") != 0)
        )
        .drop("amount")
    )


def ledger_year_ago_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the ledger's year-ago amounts and its prior-year postings."""
    return check_year_ago_amounts(read_table(spark, data_dir, "ledger"))
