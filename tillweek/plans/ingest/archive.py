"""Point-of-sale history with normalized keys, partitioned by fiscal period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillweek.functions.columns import fill_null
from tillweek.functions.text import (
    BARCODE_WIDTH,
    STORE_NUMBER_WIDTH,
    trim_to_null,
    zero_pad,
)
from tillweek.plans.dimensions import with_week_of_date
from tillweek.sources.inputs import read_validated_tables
from tillweek.sources.published import PublishedTable
from tillweek.sources.scratch import create_scratch_folder

NO_PERIOD = "none"


def normalise_keys(pos: DataFrame, calendar: DataFrame) -> DataFrame:
    """Normalize retailer, store and barcode keys, and derive week and period from the date.

    All input rows are preserved.
    """
    columns = [name for name in pos.columns if name != "fisc_yr_pd"]
    normalized = with_week_of_date(pos.select(columns), calendar, "left").withColumns(
        {
            "fisc_yr_wk": F.col("calendar_wk"),
            "retlr_nm": F.upper(trim_to_null("retlr_nm")),
            "sold_to_nbr": zero_pad(trim_to_null("sold_to_nbr"), STORE_NUMBER_WIDTH),
            "gtin": zero_pad(trim_to_null("gtin"), BARCODE_WIDTH),
        }
    )
    return normalized.select(*columns, "fisc_yr_pd")


class PeriodArchive:
    """An archive partitioned by ``fisc_yr_pd``. ``None`` selects the partition for null periods.

    Writes do not shuffle: each task writes one file per period in its data. Sales arrive roughly
    in date order, so each task writes few files and a large period is spread over many tasks.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PublishedTable(spark, path)

    def load(self, df: DataFrame) -> None:
        """Overwrite the entire archive."""
        self._table.replace(df, _partition_name_expr())

    def reload(self, df: DataFrame, periods: Sequence[int | None]) -> None:
        """Overwrite only the partitions for ``periods``, clearing any with no rows in ``df``."""
        partitions = [_partition_name(period) for period in periods]
        filtered = df.where(_partition_name_expr().isin(partitions))
        self._table.put(filtered, _partition_name_expr(), replacing=partitions)

    def read(self, *periods: int | None) -> DataFrame:
        """Read the given periods (all by default) without scanning other partitions."""
        return self._table.read(*map(_partition_name, periods))


def _partition_name(period: int | None) -> str:
    return NO_PERIOD if period is None else str(period)


def _partition_name_expr() -> Column:
    return fill_null(F.col("fisc_yr_pd").cast("string"), NO_PERIOD)


def pos_conformed_archive(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Normalize point-of-sale keys and archive the rows for per-period reads and reloads."""
    archive = PeriodArchive(spark, target or create_scratch_folder(spark, "archive"))
    archive.load(
        normalise_keys(*read_validated_tables(spark, data_dir, "pos", "calendar"))
    )
    return archive.read()
