"""Overwrite a catalog table, regardless of its layout or file format.

``INSERT OVERWRITE`` deletes the old files before the new ones are written. Instead, this module
writes to a staging table with the same definition in a new directory, then points the target at the
staged files. The target keeps its name, grants and properties, and its old files are retained for
in-flight readers.

For an unpartitioned table, the swap is a single catalog operation. A partitioned table needs
several, during which readers may see a mix of old and new partitions. If any operation fails, all
are rolled back.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillweek.session import WRITE_SETTINGS, default_settings
from tillweek.sources.storage import StoragePath

_VERSIONS_SUFFIX = "-versions"


class _TableStorage(NamedTuple):
    """A table's storage location and catalog partition metadata."""

    location: str
    partitions: JavaObject


class _CatalogTable:
    """A table accessed through the JVM catalog, since SQL can only alter partitions one by one."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        state = spark._jsparkSession.sessionState()
        self._spark, self._name = spark, name
        self._catalog = state.catalog()
        self._table = state.sqlParser().parseTableIdentifier(name)

    def files(self) -> _TableStorage:
        uri = self._catalog.getTableMetadata(self._table).location()
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        no_filter = getattr(self._spark._jvm, "scala.Option").empty()
        return _TableStorage(
            path.toString(), self._catalog.listPartitions(self._table, no_filter)
        )

    def point_at(self, storage: _TableStorage) -> None:
        stale_specs = self._keys(self.files()).diff(self._keys(storage))
        self._catalog.createPartitions(self._table, storage.partitions, True)
        self._catalog.alterPartitions(self._table, storage.partitions)
        if_exists, purge, retain_data = True, False, True
        self._catalog.dropPartitions(
            self._table, stale_specs, if_exists, purge, retain_data
        )
        self._spark.sql(
            f"ALTER TABLE {self._name} SET LOCATION {{folder}}", folder=storage.location
        )
        self._spark.catalog.refreshTable(self._name)

    def _keys(self, storage: _TableStorage) -> JavaObject:
        specs = [
            storage.partitions.apply(i).spec() for i in range(storage.partitions.size())
        ]
        return self._spark._jvm.PythonUtils.toSeq(specs)


def replace_catalog_table(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the table ``name``, or create it partitioned by ``partition_by`` if it is missing.

    Raises:
        ValueError: If the table's column names or types differ from those of ``df``.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        _create_table(df, name, partition_by)
        return
    columns = dict(spark.table(name).dtypes)
    if columns != dict(df.dtypes):
        raise ValueError(f"{name} does not have the columns {df.schema.simpleString()}")
    target = _CatalogTable(spark, name)
    staging_table = f"{name}_draft_{uuid4().hex}"
    old_storage = target.files()
    parent = old_storage.location.rpartition("/")[0]
    versions_dir = (
        parent
        if parent.endswith(_VERSIONS_SUFFIX)
        else old_storage.location + _VERSIONS_SUFFIX
    )
    staging_dir = StoragePath(spark, versions_dir).new_folder("data")
    spark.sql(
        f"CREATE TABLE {staging_table} LIKE {name} LOCATION {{folder}}",
        folder=str(staging_dir),
    )
    try:
        with default_settings(spark, WRITE_SETTINGS):
            df.select(*columns).write.insertInto(staging_table)
        new_storage = _CatalogTable(spark, staging_table).files()
    except Exception:
        staging_dir.remove()
        raise
    finally:
        spark.sql(f"DROP TABLE {staging_table}")
    try:
        target.point_at(new_storage)
    except Exception:
        target.point_at(old_storage)
        raise


def _create_table(df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
    spark, (database, _, table) = df.sparkSession, name.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    table_dir = StoragePath(
        spark, f"{database_uri}/{table.lower()}{_VERSIONS_SUFFIX}"
    ).new_folder("data")
    try:
        with default_settings(spark, WRITE_SETTINGS):
            df.write.saveAsTable(
                name, "parquet", partitionBy=[*partition_by], path=str(table_dir)
            )
    except Exception:
        table_dir.remove()
        raise
