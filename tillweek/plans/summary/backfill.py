"""Backfill historical snapshots of the point-of-sale section."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.plans.summary.sections import build_value_section
from tillweek.sources.inputs import read_validated_tables
from tillweek.sources.published import PublishedTable
from tillweek.sources.scratch import create_scratch_folder, temporary_stages

logger = logging.getLogger(__name__)

QUARTER_ENDS = (date(2023, 12, 30), date(2024, 3, 30), date(2024, 6, 29))


def backfill_snapshots(
    pos: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    cutoffs: Sequence[date],
    target: str,
    rules: ReportingRules = DEFAULT_RULES,
    rebuild: bool = False,
) -> DataFrame:
    """Publish one snapshot per cutoff date, then read back the requested snapshots.

    Each snapshot is committed separately. Existing ones are skipped so an interrupted backfill can
    resume; set ``rebuild`` to overwrite them. Snapshots for other dates are never modified.
    """
    snapshots = PublishedTable(pos.sparkSession, target)
    completed = () if rebuild else snapshots.parts()
    for cutoff in dict.fromkeys(cutoffs):
        if cutoff.isoformat() in completed:
            logger.info("The snapshot of %s is already there", cutoff)
            continue
        with temporary_stages():
            section = build_value_section(
                pos, accounts, products, calendar, cutoff, rules
            )
            snapshots.put(section, cutoff.isoformat())
    return snapshots.read(*(cutoff.isoformat() for cutoff in cutoffs))


def sales_value_backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill snapshots of the point-of-sale section for past quarter ends."""
    tables = read_validated_tables(
        spark, data_dir, "pos", "accounts", "products", "calendar"
    )
    target = target or create_scratch_folder(spark, "snapshots")
    return backfill_snapshots(*tables, QUARTER_ENDS, target, rules)
