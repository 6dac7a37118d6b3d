"""The summary's read, staging and publish steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.operators.layout import conform_to_schema, union_all
from tillweek.plans.steps.filters import filter_latest_elapsed
from tillweek.plans.summary.ledger import ledger_timeframes, ledger_wide
from tillweek.plans.summary.sections import (
    section_sales_performance,
    section_sales_value,
)
from tillweek.sources.inputs import read_table
from tillweek.sources.published import PublishedTable
from tillweek.sources.schemas import SUMMARY_SCHEMA
from tillweek.sources.scratch import create_scratch_folder, stage, temporary_stages
from tillweek.sources.targets import publish


def ledger_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ledger postings, one row per measure, with their declared schema."""
    return read_table(spark, data_dir, "ledger")


def delivered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw store sales from the feeds with their declared schema."""
    return read_table(spark, data_dir, "pos")


def store_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store master with its declared schema."""
    return read_table(spark, data_dir, "accounts")


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product master with its declared schema."""
    return read_table(spark, data_dir, "products")


def fiscal_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fiscal calendar with its declared schema."""
    return read_table(spark, data_dir, "calendar")


def conformed_ledger_section(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Conform the ledger section to the target schema, filling missing columns with null."""
    section = section_sales_performance(spark, data_dir, rules)
    return conform_to_schema(
        section, SUMMARY_SCHEMA, defaults=dict.fromkeys(SUMMARY_SCHEMA.names)
    )


def refreshed_ledger_totals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the target with the to-date ledger totals, and read it back."""
    with temporary_stages():
        totals = ledger_timeframes(spark, data_dir, rules)
        return publish(totals, target or create_scratch_folder(spark, "totals"))


def committed_sales_section(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Commit the point-of-sale section as a new version, and read exactly that version back."""
    table = PublishedTable(spark, target or create_scratch_folder(spark, "section"))
    with temporary_stages():
        return table.read(at=table.replace(section_sales_value(spark, data_dir, rules)))


def closing_net_sales(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Sum account net sales for the closing period, quarter and year, staging the ledger once."""
    timeframes = {"PTD": "fisc_yr_pd", "QTD": "fisc_yr_qtr", "YTD": "fisc_yr"}
    with temporary_stages() as stages:
        pivoted_ledger = stage(ledger_wide(spark, data_dir, rules))
        totals = union_all(
            filter_latest_elapsed(pivoted_ledger, key)
            .groupBy(F.lit(timeframe).alias("tmfrm_cd"), "plan_to_nbr", "plan_to_nm")
            .agg(F.sum("actl_nsv").alias("actl_nsv"))
            for timeframe, key in timeframes.items()
        )
        return stages.keep(stage(totals))
