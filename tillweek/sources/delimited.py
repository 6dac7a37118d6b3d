"""Read and write CSV files that round-trip losslessly."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from tillweek.sources.published import PublishedTable

# Multiline CSV files are not splittable across tasks, so cap their size.
MAX_ROWS_PER_FILE = 1_000_000

# RFC 4180 quoting. An explicit line separator prevents newline normalization inside values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _format_number(field: StructField) -> Column:
    """Cast a numeric column to string, formatting zero as "0". Negative zero keeps its sign."""
    text = F.col(field.name).cast("string")
    zero = F.lit(0).cast(field.dataType).cast("string")
    return F.when(text == zero, "0").otherwise(text)


class PublishedCsv(PublishedTable):
    """A published table stored as CSV. Null is an empty field and the empty string is ``""``."""

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        fractional_fields = (
            field for field in df.schema if isinstance(field.dataType, FractionalType)
        )
        formatted_df = df.withColumns(
            {field.name: _format_number(field) for field in fractional_fields}
        )
        return formatted_df.write.format("csv").options(
            **_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE
        )

    def _reader(self) -> DataFrameReader:
        # Spark reads both empty fields and values equal to nullValue as null, and the default
        # nullValue matches "". A sentinel absent from the data keeps "" distinct from null.
        null_sentinel = uuid4().hex
        options = {
            **_CSV_OPTIONS,
            "multiLine": True,
            "nullValue": null_sentinel,
            "mode": "FAILFAST",
        }
        return self._spark.read.format("csv").options(**options)
