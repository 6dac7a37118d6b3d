"""Publish a validated table partitioned into accepted and quarantined rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillweek.sources.published import PublishedTable

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def publish_with_quarantine(
    df: DataFrame, is_valid: Column, target: str
) -> PublishedTable:
    """Overwrite ``target`` with ``ACCEPTED`` and ``QUARANTINE`` partitions in one atomic write."""
    table = PublishedTable(df.sparkSession, target)
    table.replace(df, part=F.when(is_valid, ACCEPTED).otherwise(QUARANTINE))
    return table
