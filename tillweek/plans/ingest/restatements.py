"""Merge feed restatements into point-of-sale history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.amounts import TOTAL_TYPE, sum_amounts_or_zero
from tillweek.functions.columns import not_null
from tillweek.operators.changes import (
    UPSERT,
    ChangeLog,
    apply_changes,
    get_latest_changes,
)
from tillweek.operators.joins import selective_semi_join
from tillweek.plans.dimensions import with_week_of_date
from tillweek.sources.inputs import read_validated_tables, read_tables
from tillweek.sources.schemas import SALE_COLUMNS, SALE_KEY
from tillweek.sources.scratch import create_scratch_folder, temporary_stages
from tillweek.sources.targets import publish

RESTATEMENTS = ChangeLog(
    SALE_KEY, SALE_COLUMNS, effective="issued_ts", entry_id="restate_id"
)


def merge_restatements(
    pos: DataFrame, restatements: DataFrame, target: str
) -> DataFrame:
    """Apply restatement upserts and deletes to ``pos`` and publish the result atomically."""
    with temporary_stages():
        return publish(apply_changes(pos, restatements, RESTATEMENTS), target)


def preview_restatements(
    pos: DataFrame, restatements: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Preview a merge's impact on record counts and sales value per feed and fiscal period."""
    latest_changes = get_latest_changes(restatements, RESTATEMENTS)
    affected_sales = (
        selective_semi_join(
            pos.select(*SALE_KEY, "sale_val"), latest_changes.select(*SALE_KEY)
        )
        .groupBy(*SALE_KEY)
        .agg(sum_amounts_or_zero("sale_val").alias("old_val"))
    )
    is_upsert = F.col("op_cd") == UPSERT
    is_matched = not_null("old_val")
    return (
        with_week_of_date(
            latest_changes.join(affected_sales, list(SALE_KEY), "left"),
            calendar,
            "left",
        )
        .groupBy("src_nm", "fisc_yr_pd")
        .agg(
            F.count_if(is_upsert & is_matched).alias("replaced_records"),
            F.count_if(is_upsert & ~is_matched).alias("added_records"),
            F.count_if(~is_upsert & is_matched).alias("withdrawn_records"),
            F.count_if(~is_upsert & ~is_matched).alias("unmatched_withdrawals"),
            sum_amounts_or_zero("old_val").alias("old_sale_val"),
            sum_amounts_or_zero(F.when(is_upsert, F.col("sale_val"))).alias(
                "new_sale_val"
            ),
        )
        .withColumn(
            "change_val",
            (F.col("new_sale_val") - F.col("old_sale_val")).cast(TOTAL_TYPE),
        )
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of pending restatements on each period's sales without merging them."""
    tables = read_tables(spark, data_dir, "pos", "pos_restatements", "calendar")
    return preview_restatements(*tables)


def pos_restatement_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return point-of-sale history with each record's latest restatement applied."""
    tables = read_validated_tables(spark, data_dir, "pos", "pos_restatements")
    return merge_restatements(
        *tables, target or create_scratch_folder(spark, "restated")
    )
