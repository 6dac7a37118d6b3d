"""Helpers for published tables that are appended in batches, then read and compacted per group.

Each part is named ``<group>.<number>``, after its group and the number of the batch that wrote it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_AFTER_BATCHES = 8


def part_name(group: Column, batch_number: int) -> Column:
    """Return the part name for rows of ``group`` written by the given batch."""
    return F.concat(group, F.lit(f".{batch_number}"))


def group_of(part: str) -> str:
    """Extract the group from a part name."""
    return part.rpartition(".")[0]


def filter_parts_by_group(groups: Collection[str], parts: Iterable[str]) -> list[str]:
    """Return the parts that belong to any of ``groups``."""
    return [part for part in parts if group_of(part) in groups]


def get_parts_to_compact(
    parts: Collection[str], limit: int = COMPACT_AFTER_BATCHES
) -> list[str]:
    """Return all parts of groups with at least ``limit`` parts, for the next batch to compact."""
    part_counts = Counter(map(group_of, parts))
    return [part for part in parts if part_counts[group_of(part)] >= limit]
