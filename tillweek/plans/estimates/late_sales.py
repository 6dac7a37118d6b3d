"""Project final sales for recent weeks, allowing for late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillweek.functions.amounts import sum_amounts, sum_amounts_or_zero, safe_divide
from tillweek.functions.columns import not_null, fill_null, positive
from tillweek.functions.fiscal import utc_date
from tillweek.operators.layout import union_with_missing_columns
from tillweek.plans.dimensions import with_week_of_date
from tillweek.sources.inputs import read_tables
from tillweek.sources.scratch import stage

# Data for a sale date is considered complete after this many days.
SETTLED_AFTER_DAYS = 182


def project_late_sales(
    pos: DataFrame, calendar: DataFrame, settled_after_days: int = SETTLED_AFTER_DAYS
) -> DataFrame:
    """Return loaded and projected positive sales for unsettled dates, by feed and week.

    A feed's settled dates give the fraction of daily sales loaded by each age. Each unsettled date
    is divided by the fraction for its age at the latest load, or left unchanged if there is none.
    """
    daily_loads = stage(
        pos.where(not_null("fisc_dt") & positive("sale_val"))
        .groupBy("src_nm", "fisc_dt", utc_date("load_ts").alias("load_dt"))
        .agg(sum_amounts("sale_val").alias("sale_val"))
    )
    latest_load_date = daily_loads.agg(F.max("load_dt")).scalar()
    loads_with_age = daily_loads.withColumn(
        "age", F.datediff(latest_load_date, "fisc_dt")
    )
    is_unsettled = F.col("age") < settled_after_days
    history = loads_with_age.where(~is_unsettled).select(
        "src_nm",
        F.datediff("load_dt", "fisc_dt").alias("age"),
        F.col("sale_val").alias("arrived"),
    )
    running_window = Window.partitionBy("src_nm").orderBy("age")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scale = safe_divide(
        F.sum("arrived").over(full_window), F.sum("arrived").over(running_window)
    )
    daily_projections = (
        union_with_missing_columns([loads_with_age.where(is_unsettled), history])
        .groupBy("src_nm", "age")
        .agg(
            F.max("fisc_dt").alias("fisc_dt"),
            sum_amounts("sale_val").alias("sale_val"),
            F.sum("arrived").alias("arrived"),
        )
        .withColumn("expected", F.col("sale_val") * fill_null(scale, 1.0))
    )
    return (
        with_week_of_date(daily_projections, calendar)
        .groupBy("src_nm", "fisc_wk_end_dt")
        .agg(
            sum_amounts_or_zero("sale_val").alias("loaded_val"),
            F.sum("expected").alias("expected_val"),
        )
        .withColumn("completeness", safe_divide("loaded_val", "expected_val"))
    )


def late_sales_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's recent weekly sales, scaled up for expected late-arriving rows."""
    return project_late_sales(*read_tables(spark, data_dir, "pos", "calendar"))
