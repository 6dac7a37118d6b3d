"""Quarter- and year-to-date ledger totals by fiscal period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.functions.amounts import TOTAL_TYPE, sum_amounts_or_zero
from tillweek.functions.columns import not_null
from tillweek.plans.selections import select_elapsed_postings
from tillweek.sources.inputs import read_table


def compute_period_running_totals(ledger: DataFrame) -> DataFrame:
    """Compute period, quarter-to-date and year-to-date totals per account, currency and measure."""
    series_key = ["plan_to_nbr", "val_curr_cd", "meas_nm"]
    period_key = ["fisc_yr", "fisc_qtr", "fisc_pd"]
    timeframe_windows = {
        "qtd": Window.partitionBy(*series_key, "fisc_yr", "fisc_qtr").orderBy(
            "fisc_pd"
        ),
        "ytd": Window.partitionBy(*series_key, "fisc_yr").orderBy("fisc_pd"),
    }
    running_totals = [
        F.sum(f"{prefix}period_val")
        .over(window)
        .cast(TOTAL_TYPE)
        .alias(f"{prefix}{timeframe}_val")
        for prefix in ("", "yr_ago_")
        for timeframe, window in timeframe_windows.items()
    ]
    return (
        select_elapsed_postings(ledger)
        .where(not_null(*period_key))
        .groupBy(*series_key, *period_key)
        .agg(
            sum_amounts_or_zero("amount").alias("period_val"),
            sum_amounts_or_zero("yr_ago_amount").alias("yr_ago_period_val"),
        )
        .repartition(*series_key, "fisc_yr")
        .select(*series_key, *period_key, "period_val", *running_totals)
    )


def ledger_running_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarter- and year-to-date ledger totals per elapsed period, with year-ago values."""
    return compute_period_running_totals(read_table(spark, data_dir, "ledger"))
