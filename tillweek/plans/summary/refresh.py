"""Full refresh of the weekly summary: rebuild both sections from the five inputs into one table."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tillweek.config import DEFAULT_RULES, NOT_APPLICABLE, ReportingRules
from tillweek.functions.columns import not_null, fill_null
from tillweek.functions.text import hash_key
from tillweek.operators.layout import conform_to_schema, union_all
from tillweek.plans.summary.ledger import find_ledger_close
from tillweek.plans.summary.sections import (
    build_performance_section,
    build_value_section,
)
from tillweek.session import run_concurrently
from tillweek.sources.inputs import read_validated_tables, read_input
from tillweek.sources.schemas import AUDIT_COLUMNS, PRODUCT_ATTRIBUTES, SUMMARY_SCHEMA
from tillweek.sources.scratch import create_scratch_folder, temporary_stages
from tillweek.sources.targets import publish

logger = logging.getLogger(__name__)

# Input columns for hash_key, in order. Consumers store the hash, so this must not change.
HASHED_COLUMNS = (
    "src_nm",
    "sectn_nm",
    "fisc_wk_end_dt",
    "tmfrm_cd",
    "plan_to_nbr",
    "plan_to_nm",
    "catg_nm",
    "dp_bu_cd",
    "comrcl_catg_cd",
)

SUMMARY_PARTITIONS = ("sectn_nm", "fisc_wk_end_dt")

_SECTION_SCHEMA = StructType(
    [
        field
        for field in SUMMARY_SCHEMA
        if field.name not in ("hash_key", *AUDIT_COLUMNS)
    ]
)
_ZERO_MEASURES = {
    field.name: 0 for field in SUMMARY_SCHEMA if isinstance(field.dataType, NumericType)
}


class SummaryInputs(NamedTuple):
    """The five input tables for the summary."""

    ledger: DataFrame
    pos: DataFrame
    accounts: DataFrame
    products: DataFrame
    calendar: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> SummaryInputs:
        """Read the inputs from ``data_dir`` and validate their schemas."""
        return cls(*read_validated_tables(spark, data_dir, *cls._fields))

    @classmethod
    def locate(cls, spark: SparkSession, **locations: str) -> SummaryInputs:
        """Read each input from its own table name or path and validate its schema."""
        if set(locations) != set(cls._fields):
            raise ValueError(
                f"Expected locations for {cls._fields}, but got {tuple(locations)}"
            )
        return cls(
            **{
                name: read_input(spark, name, source)
                for name, source in locations.items()
            }
        )


def union_sections(*sections: DataFrame) -> DataFrame:
    """Union the sections under a common schema, filling missing measure columns with 0."""
    return union_all(
        conform_to_schema(section, _SECTION_SCHEMA, _ZERO_MEASURES)
        for section in sections
    )


def has_account() -> Column:
    """True for rows with a non-null account number, including an empty string."""
    return not_null("plan_to_nbr")


def with_hash_key(df: DataFrame) -> DataFrame:
    """Add ``hash_key``, which is shared by an account's stores and null if any input is null."""
    return df.withColumn("hash_key", hash_key(*HASHED_COLUMNS))


def fill_missing_product_labels(df: DataFrame) -> DataFrame:
    """Fill null product labels with 'NA'."""
    return df.withColumns(
        {name: fill_null(name, NOT_APPLICABLE) for name in PRODUCT_ATTRIBUTES}
    )


def with_audit_columns(df: DataFrame, load_time: Column) -> DataFrame:
    """Set all audit columns to ``load_time``."""
    return df.withColumns(dict.fromkeys(AUDIT_COLUMNS, load_time))


def ledger_section(
    inputs: SummaryInputs, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Build the ledger section as of the latest closed period.

    Raises:
        UnreadableAmountError: If the ledger has a non-numeric amount for a summary measure.
    """
    close = find_ledger_close(inputs.ledger, rules)
    logger.info("The ledger is closed up to period %s", close.period)
    return build_performance_section(
        inputs.ledger, inputs.accounts, inputs.calendar, close, rules
    )


def sales_section(
    inputs: SummaryInputs,
    cutoff: date | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the point-of-sale section as of ``cutoff``.

    The cutoff defaults to the feeds' common cutoff. The section is empty if neither is available.
    """
    _, pos, *dimensions = inputs
    return build_value_section(pos, *dimensions, cutoff, rules)


def assemble_summary(*sections: DataFrame) -> DataFrame:
    """Union the sections into the target schema, adding the hash key and audit columns.

    Rows with a null account number are dropped.
    """
    combined = union_sections(*sections).where(has_account())
    # Hash before filling nulls: a row with a missing label shows 'NA' but keeps a null hash.
    filled = fill_missing_product_labels(with_hash_key(combined))
    return conform_to_schema(
        with_audit_columns(filled, F.current_timestamp()), SUMMARY_SCHEMA
    )


def build_summary(
    inputs: SummaryInputs,
    cutoff: date | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the full summary, running the ledger close and cutoff scans concurrently."""
    sections = run_concurrently(
        inputs.pos.sparkSession,
        partial(ledger_section, inputs, rules),
        partial(sales_section, inputs, cutoff, rules),
    )
    return assemble_summary(*sections)


def refresh_summary(
    inputs: SummaryInputs,
    target: str,
    rules: ReportingRules = DEFAULT_RULES,
    cutoff: date | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """Rebuild the summary, overwrite ``target`` (a directory or table) and read it back.

    The cutoff is derived from the feeds unless provided. An existing target keeps its partitioning;
    a new one can be ``partitioned`` by section and week. Errors propagate and leave the previous
    summary intact. Staged data is always cleaned up before the call ends.
    """
    partition_cols = SUMMARY_PARTITIONS if partitioned else ()
    with temporary_stages():
        return publish(build_summary(inputs, cutoff, rules), target, partition_cols)


def unpublished_summary(
    spark: SparkSession, data_dir: str, rules: ReportingRules = DEFAULT_RULES
) -> DataFrame:
    """Build the summary from ``data_dir`` without audit columns, for downstream reports."""
    return build_summary(SummaryInputs.read(spark, data_dir), rules=rules).drop(
        *AUDIT_COLUMNS
    )


def weekly_summary(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the weekly sales summary from ledger, point-of-sale and master data."""
    target = target or create_scratch_folder(spark, "summary")
    return refresh_summary(SummaryInputs.read(spark, data_dir), target, rules)
