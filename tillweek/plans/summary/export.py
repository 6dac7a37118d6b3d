"""Export the summary as CSV for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.plans.summary.refresh import unpublished_summary
from tillweek.sources.delimited import PublishedCsv
from tillweek.sources.schemas import AUDIT_COLUMNS
from tillweek.sources.scratch import create_scratch_folder, temporary_stages


def export_summary(summary: DataFrame, target: str) -> DataFrame:
    """Overwrite the export at ``target``, partitioned by section, and read it back."""
    export = PublishedCsv(summary.sparkSession, target)
    export.replace(summary.drop(*AUDIT_COLUMNS), part=F.col("sectn_nm"))
    return export.read()


def summary_csv_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the summary and export it as CSV, preserving every row and value."""
    target = target or create_scratch_folder(spark, "export")
    with temporary_stages():
        return export_summary(unpublished_summary(spark, data_dir, rules), target)
