"""Weekly pipeline: ingest deliveries, restatements and store changes, then refresh the summary."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.operators.changes import apply_changes
from tillweek.plans.ingest.feed_files import parse_split_lines, split_lines
from tillweek.plans.ingest.quarantine import QUARANTINE
from tillweek.plans.ingest.restatements import RESTATEMENTS
from tillweek.plans.master.changes import STORE_CHANGES
from tillweek.plans.summary.refresh import SummaryInputs, refresh_summary
from tillweek.session import run_concurrently
from tillweek.sources.inputs import read_validated_tables
from tillweek.sources.published import PublishedTable
from tillweek.sources.schemas import SALE_COLUMNS
from tillweek.sources.scratch import create_scratch_folder, temporary_stages

logger = logging.getLogger(__name__)

HISTORY = "history"
STORE_MASTER = "stores"


class Deliveries(NamedTuple):
    """Incoming data: raw feed lines (``line``, ``file_path``), restatements and store changes."""

    lines: DataFrame
    restatements: DataFrame
    account_changes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Deliveries:
        """Read the delivery tables from ``data_dir``."""
        table_names = ("pos_feed_lines", "pos_restatements", "account_changes")
        lines, *change_logs = read_validated_tables(spark, data_dir, *table_names)
        renamed_cols = [
            F.col("line_txt").alias("line"),
            F.col("file_nm").alias("file_path"),
        ]
        return cls(lines.select(renamed_cols), *change_logs)


def run_ingest_cycle(
    inputs: SummaryInputs,
    deliveries: Deliveries,
    state_path: str,
    target: str,
    rules: ReportingRules = DEFAULT_RULES,
    cycle_name: str | None = None,
) -> DataFrame:
    """Update sales and stores, publish the summary, and return the published data.

    The ``QUARANTINE`` table of rejected lines and the updated ``HISTORY`` and ``STORE_MASTER``
    tables are each written atomically under ``state_path``. The summary is built from the stored
    tables once all three writes have completed.

    The inputs are never modified, so reruns do not double count deliveries. Reusing a
    ``cycle_name`` resumes an interrupted run by skipping completed tables; use a new name if the
    inputs have changed. Errors propagate and leave the previous summary in place.
    """
    spark, cycle_name = inputs.pos.sparkSession, cycle_name or uuid4().hex
    accepted, rejected = parse_split_lines(split_lines(deliveries.lines))
    sales = inputs.pos.select(*SALE_COLUMNS).unionByName(accepted)

    def make_publish_task(
        table_name: str, build_df: Callable[[], DataFrame]
    ) -> Callable[[], DataFrame]:
        def publish_table() -> DataFrame:
            table = PublishedTable(spark, f"{state_path}/{table_name}")
            if table.latest().notes.get("cycle") == cycle_name:
                logger.info("Cycle %s has stored its %s before", cycle_name, table_name)
            else:
                table.replace(build_df(), notes={"cycle": cycle_name})
            return table.read()

        return publish_table

    restatements = deliveries.restatements
    account_changes = deliveries.account_changes
    with temporary_stages():
        pos, accounts, _ = run_concurrently(
            spark,
            make_publish_task(
                HISTORY, lambda: apply_changes(sales, restatements, RESTATEMENTS)
            ),
            make_publish_task(
                STORE_MASTER,
                lambda: apply_changes(inputs.accounts, account_changes, STORE_CHANGES),
            ),
            make_publish_task(QUARANTINE, lambda: rejected),
        )
    return refresh_summary(inputs._replace(pos=pos, accounts=accounts), target, rules)


def delivery_to_summary(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Load deliveries, apply restatements and store changes, and publish the resulting summary."""
    output_dir = target or create_scratch_folder(spark, "cycle")
    inputs = SummaryInputs.read(spark, data_dir)
    deliveries = Deliveries.read(spark, data_dir)
    return run_ingest_cycle(
        inputs, deliveries, output_dir, f"{output_dir}/summary", rules
    )
