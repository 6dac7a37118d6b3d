"""String expressions for keys, names and labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillweek.config import CategoryRule
from tillweek.functions.columns import (
    ColumnOrName,
    as_column,
    first_matching_label,
    fill_null,
)

ACCOUNT_NUMBER_WIDTH = 10
STORE_NUMBER_WIDTH = 10
BARCODE_WIDTH = 14


def normalize_account_number(value: ColumnOrName) -> Column:
    """Zero-pad or right-truncate a ledger account number to match the store master format."""
    return F.lpad(value, ACCOUNT_NUMBER_WIDTH, "0")


def zero_pad(value: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to ``width`` without truncating longer values."""
    return F.lpad(value, F.greatest(F.length(value), F.lit(width)), "0")


def is_not_blank(value: ColumnOrName) -> Column:
    """Return true if the string has a non-space character (tabs count), or null for null input."""
    return F.trim(value) != ""


def trim_to_null(value: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.when(is_not_blank(value), F.trim(value))


def is_none_of(value: ColumnOrName, options: Iterable[str]) -> Column:
    """Return true if the string is non-null and not in ``options`` (case-insensitive)."""
    upper = F.upper(value)
    return upper.isNotNull() & ~upper.isin([option.upper() for option in options])


def lacks_marker(value: ColumnOrName, marker: str) -> Column:
    """Return true if ``marker`` is not a substring (case-insensitive), or null for null input."""
    return ~F.upper(value).contains(marker.upper())


def canonical_name(name: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Return the first matching prefix (case-sensitive), falling back to the uppercased name."""
    cases = ((prefix, as_column(name).startswith(prefix)) for prefix in prefixes)
    return first_matching_label(cases, otherwise=F.upper(name))


def commercial_category(
    category: ColumnOrName, unit: ColumnOrName, rules: Iterable[CategoryRule]
) -> Column:
    """Return the label of the first rule that exactly matches the category and unit, or null."""
    return first_matching_label(
        (
            rule.label,
            as_column(unit).isin(*rule.units)
            & as_column(category).isin(*rule.categories),
        )
        for rule in rules
    )


def concat_as_text(*values: ColumnOrName) -> Column:
    """Concatenate values as strings with no separator, returning null if any is null.

    Dates are formatted as yyyy-MM-dd.
    """
    return F.concat(*(as_column(value).cast("string") for value in values))


def hash_key(*values: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the concatenated values, or null if any is null."""
    return F.md5(concat_as_text(*values))


def surrogate_key(*values: ColumnOrName) -> Column:
    """Build a non-null MD5 key. Values are length-prefixed to keep their boundaries unambiguous."""
    strings = (as_column(value).cast("string") for value in values)
    return hash_key(
        *(fill_null(concat_as_text(F.length(s), F.lit(":"), s), "-") for s in strings)
    )
