"""Sales totals by summary hash key, for change data capture (CDC) consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillweek.config import DEFAULT_RULES, ReportingRules
from tillweek.functions.amounts import grand_totals
from tillweek.functions.columns import any_of, first_matching_label, not_null
from tillweek.plans.summary.refresh import HASHED_COLUMNS, with_hash_key
from tillweek.plans.summary.sections import build_value_section
from tillweek.session import get_parquet_codec
from tillweek.sources.published import PublishedTable
from tillweek.sources.scratch import stage

TOTAL_COLUMNS = ("row_count", "sale_val", "yr_ago_sale_val")


def sum_by_hash_key(
    pos: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    rules: ReportingRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the summary's point-of-sale rows by hash key, excluding null keys."""
    section = build_value_section(pos, accounts, products, calendar, rules=rules)
    return (
        with_hash_key(section.where(not_null(*HASHED_COLUMNS)))
        .groupBy("hash_key")
        .agg(
            F.count("*").alias("row_count"),
            *grand_totals("sale_val", "yr_ago_sale_val"),
        )
    )


def compare_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join old and new totals on hash key and label each row with its change type."""
    joined = old.withColumnsRenamed(
        {name: f"old_{name}" for name in TOTAL_COLUMNS}
    ).join(
        new.withColumnsRenamed({name: f"new_{name}" for name in TOTAL_COLUMNS}),
        "hash_key",
        "full",
    )
    change_conditions = [
        ("insert", F.col("old_row_count").isNull()),
        ("delete", F.col("new_row_count").isNull()),
        (
            "update",
            any_of(
                F.col(f"old_{name}") != F.col(f"new_{name}") for name in TOTAL_COLUMNS
            ),
        ),
    ]
    return joined.select(
        "hash_key",
        first_matching_label(change_conditions, otherwise="keep").alias("change_cd"),
        *(f"{side}_{name}" for name in TOTAL_COLUMNS for side in ("old", "new")),
    )


def merge_totals(totals: DataFrame, target: str) -> DataFrame:
    """Merge ``totals`` into ``target`` so that the two match, and return the change set.

    Inserts, updates and deletes are committed atomically. A missing target is treated as empty.
    """
    table = PublishedTable(totals.sparkSession, target)
    existing = table.read() if table.exists() else totals.limit(0)
    changes = stage(
        compare_totals(existing, totals), get_parquet_codec(totals.sparkSession)
    )
    remaining = changes.where(F.col("change_cd") != "delete")
    table.replace(
        remaining.select(
            "hash_key", *(F.col(f"new_{n}").alias(n) for n in TOTAL_COLUMNS)
        )
    )
    return changes
