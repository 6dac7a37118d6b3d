"""Subtotals of the summary's point-of-sale section, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.amounts import grand_totals, safe_divide
from tillweek.operators.grouping import aggregate_in_bounded_partitions
from tillweek.operators.sizing import estimate_num_partitions, usual_tasks
from tillweek.plans.summary.refresh import has_account
from tillweek.plans.summary.sections import section_sales_value
from tillweek.sources.scratch import stage

DIMENSIONS = ("plan_to_nbr", "comrcl_catg_cd", "fisc_wk_end_dt")
LEVELS = 2 ** len(DIMENSIONS)

# A store usually has one account, so two grouping sets keep its row count and the rest are small.
_TOTALS_PER_ROW = 3


def build_sales_cube(section: DataFrame) -> DataFrame:
    """Build a cube of sales and exact store counts by account, commercial category and week.

    ``level_id`` is a bitmask of the rolled-up dimensions, with account as the highest bit.
    Rows are pre-aggregated per store, so only those totals are exploded into eight grouping sets.
    Each partition holds a few stores and computes partial store counts before the next shuffle.
    """
    spark = section.sparkSession
    amount_cols = ("sale_val", "yr_ago_sale_val")
    group_keys = [*DIMENSIONS, "sold_to_nbr"]
    agg_exprs = grand_totals(*amount_cols)
    sales = stage(section.where(has_account()).select(*group_keys, *amount_cols))
    num_partitions = max(
        estimate_num_partitions(spark, sales.count() * _TOTALS_PER_ROW),
        usual_tasks(spark),
    )
    masked_dimensions = {
        name: F.when(F.col("level_id").bitwiseAND(1 << bit) == 0, F.col(name))
        for bit, name in enumerate(reversed(DIMENSIONS))
    }
    cube = (
        aggregate_in_bounded_partitions(sales, group_keys, agg_exprs)
        .repartition(num_partitions, "sold_to_nbr")
        .withColumn("level_id", F.explode(F.lit(list(range(LEVELS)))))
        .withColumns(masked_dimensions)
        .groupBy("level_id", *group_keys)
        .agg(*agg_exprs)
        .groupBy("level_id", *DIMENSIONS)
        .agg(F.count("sold_to_nbr").alias("store_count"), *agg_exprs)
    )
    return cube.select(
        "level_id",
        *DIMENSIONS,
        "sale_val",
        "yr_ago_sale_val",
        "store_count",
        safe_divide("sale_val", "yr_ago_sale_val").alias("sales_ratio"),
    )


def sales_value_subtotals(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Return all point-of-sale section subtotals by account, commercial category and week."""
    return build_sales_cube(section_sales_value(spark, data_dir, rules))
