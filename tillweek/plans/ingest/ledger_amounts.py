"""Load the ledger, parsing string amounts into numeric columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.amounts import try_parse_number
from tillweek.functions.columns import first_matching_label
from tillweek.functions.text import normalize_account_number
from tillweek.plans.ingest.quarantine import publish_with_quarantine
from tillweek.plans.summary.ledger import (
    has_invalid_amount,
    is_counted_measure,
    is_reported_unit,
)
from tillweek.sources.inputs import read_table
from tillweek.sources.schemas import LEDGER_AMOUNTS
from tillweek.sources.scratch import create_scratch_folder

STATUS_OK = "ok"


def cast_ledger_amounts(
    ledger: DataFrame, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Add numeric amounts and a ``load_status`` to every posting.

    The status is 'ok', 'blocking' for an invalid amount that would fail a summary refresh, or
    'unreadable' for one that the summary does not use. The raw amount strings are kept only for
    'blocking' and 'unreadable' rows.
    """
    status_conditions = [
        (STATUS_OK, ~has_invalid_amount()),
        ("blocking", is_reported_unit(rules) & is_counted_measure()),
    ]
    typed_ledger = ledger.withColumns(
        {
            "plan_to_nbr": normalize_account_number("plan_to_nbr"),
            "actl_val": try_parse_number("actl_meas_val"),
            "yr_ago_val": try_parse_number("actl_yr_ago_meas_val"),
            "load_status": first_matching_label(
                status_conditions, otherwise="unreadable"
            ),
        }
    )
    is_invalid = F.col("load_status") != STATUS_OK
    return typed_ledger.withColumns(
        {name: F.when(is_invalid, F.col(name)) for name in LEDGER_AMOUNTS}
    )


def ledger_typed_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the ledger with numeric amounts, quarantine invalid rows, and return all rows."""
    typed_ledger = cast_ledger_amounts(read_table(spark, data_dir, "ledger"), rules)
    target = target or create_scratch_folder(spark, "ledger")
    table = publish_with_quarantine(
        typed_ledger, F.col("load_status") == STATUS_OK, target
    )
    return table.read().drop(*LEDGER_AMOUNTS)
